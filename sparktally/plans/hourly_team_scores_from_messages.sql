-- Hourly team totals over every accepted message.
WITH distinct_messages AS (
    SELECT * FROM game_messages QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY published_at) = 1
), split_payload AS (
    SELECT *, string_split(payload, ',') AS p, attributes['timestamp_ms'] AS attr FROM distinct_messages
), fields AS (
    SELECT msg_id, published_at, len(p) AS n, attr,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "user",
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS score_text,
           regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text
    FROM split_payload
), accepted AS (
    SELECT msg_id, published_at, "user", team, CAST(score_text AS INTEGER) AS score, CAST(attr AS BIGINT) AS ts_ms
    FROM fields
    WHERE n >= 4
      AND regexp_full_match(score_text, '[+-]?[0-9]+') AND try_cast(score_text AS INTEGER) IS NOT NULL
      AND regexp_full_match(time_text, '[+-]?[0-9]+') AND try_cast(time_text AS BIGINT) IS NOT NULL
      AND regexp_full_match(attr, '[+-]?[0-9]+') AND try_cast(attr AS BIGINT) IS NOT NULL
), watermarked AS (
    SELECT *, max(ts_ms) OVER (ORDER BY published_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
    FROM accepted
)
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, strftime(timezone('America/Los_Angeles', make_timestamp(window_ms * 1000) AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%g') AS window_start
FROM (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_ms FROM accepted) GROUP BY team, window_ms

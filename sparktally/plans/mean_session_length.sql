-- Mean session length per 30-minute window over messages kept while the watermark is before
-- event time + 5 min.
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
, kept AS (SELECT "user", ts_ms FROM watermarked WHERE NOT coalesce(wm >= ts_ms + 300000, false))
, flagged AS (
    SELECT "user", ts_ms,
           CASE WHEN lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) IS NULL
                  OR ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) >= 300000 THEN 1 ELSE 0 END AS new_session
    FROM kept
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM flagged
), sessions AS (
    SELECT min(ts_ms) AS start_ms, max(ts_ms) + 300000 AS end_ms FROM numbered GROUP BY "user", sid
), placed AS (
    SELECT (end_ms - 1) - ((((end_ms - 1) % 1800000) + 1800000) % 1800000) AS window_ms, (end_ms - start_ms) // 60000 AS minutes FROM sessions
)
SELECT strftime(timezone('America/Los_Angeles', make_timestamp(window_ms * 1000) AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%g') AS window_start, avg(minutes) AS mean_duration FROM placed GROUP BY window_ms

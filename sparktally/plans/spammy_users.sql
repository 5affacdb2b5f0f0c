-- Users above 2.5 times the mean user total of their hourly window.
WITH split_lines AS (
    SELECT path, line_no, line, string_split(line, ',') AS p FROM game_lines
), fields AS (
    SELECT path, line_no, line, len(p) AS n,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "user",
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS score_text,
           regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text
    FROM split_lines
), checked AS (
    SELECT *,
           coalesce(regexp_full_match(score_text, '[+-]?[0-9]+') AND try_cast(score_text AS INTEGER) IS NOT NULL, false) AS score_ok,
           coalesce(regexp_full_match(time_text, '[+-]?[0-9]+') AND try_cast(time_text AS BIGINT) IS NOT NULL, false) AS time_ok
    FROM fields
), events AS (
    SELECT path, line_no, "user", team, CAST(score_text AS INTEGER) AS score, CAST(time_text AS BIGINT) AS ts_ms
    FROM checked WHERE n >= 4 AND score_ok AND time_ok
)
, windowed AS (
    SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_ms FROM events
), users AS (
    SELECT window_ms, "user", CAST(sum(score) AS BIGINT) AS total_score FROM windowed GROUP BY window_ms, "user"
), scored AS (
    SELECT *, avg(total_score) OVER (PARTITION BY window_ms) AS mean_total FROM users
)
SELECT strftime(timezone('America/Los_Angeles', make_timestamp(window_ms * 1000) AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%g') AS window_start, "user", total_score, mean_total FROM scored WHERE total_score > 2.5 * mean_total

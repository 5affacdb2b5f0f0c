-- Mean session length per 30-minute window of session end minus 1 ms.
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
, flagged AS (
    SELECT "user", ts_ms,
           CASE WHEN lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) IS NULL
                  OR ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) >= 300000 THEN 1 ELSE 0 END AS new_session
    FROM events
), numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
), sessions AS (
    SELECT "user", min(ts_ms) AS start_ms, max(ts_ms) + 300000 AS end_ms, count(*) AS events FROM numbered GROUP BY "user", sid
)
, placed AS (
    SELECT (end_ms - 1) - ((((end_ms - 1) % 1800000) + 1800000) % 1800000) AS window_ms, (end_ms - start_ms) // 60000 AS minutes FROM sessions
)
SELECT strftime(timezone('America/Los_Angeles', make_timestamp(window_ms * 1000) AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%g') AS window_start, avg(minutes) AS mean_duration FROM placed GROUP BY window_ms

-- Game lines that do not parse, with the first failing check.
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
SELECT path, line_no, line,
       CASE WHEN n < 3 THEN 'missing_field' WHEN NOT score_ok THEN 'bad_score'
            WHEN n < 4 THEN 'missing_field' ELSE 'bad_time' END AS reason
FROM checked WHERE NOT (n >= 4 AND score_ok AND time_ok)

-- Readings more than three standard deviations from the mean of their member and measure.
WITH data_lines AS (
    SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS stripped
    FROM coded_lines
    WHERE NOT contains(line, 'ID,Code,Value,Date') AND length(line) > 0
), split_lines AS (
    SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS p FROM data_lines
), fields AS (
    SELECT path, line_no, line, len(p) AS n,
           nullif(p[1], '') AS c1,
           nullif(p[2], '') AS c2,
           nullif(p[3], '') AS c3,
           nullif(p[4], '') AS c4
    FROM split_lines
), judged AS (
    SELECT *, n > 4 AS too_many,
           CAST(NULL AS VARCHAR) AS bad_column
    FROM fields
), texts AS (
    SELECT c1 AS "ID", c2 AS "Code",
           regexp_replace(c3, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v,
           regexp_replace(c4, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
    FROM judged WHERE NOT too_many AND bad_column IS NULL
), readings AS (
    SELECT "ID", "Code",
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(d AS DATE)
                WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END AS "Date",
           CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(v AS DOUBLE) END AS value
    FROM texts WHERE "ID" IS NOT NULL AND "Code" IS NOT NULL
), usable AS (
    SELECT * FROM readings WHERE "Date" IS NOT NULL AND value IS NOT NULL
), usual AS (
    SELECT "ID", "Code", avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM usable GROUP BY ALL HAVING min(value) < max(value)
)
SELECT "ID", "Code", "Date", value, mean_value, stddev_value
FROM usable JOIN usual USING ("ID", "Code")
WHERE abs(value - mean_value) > 3 * stddev_value

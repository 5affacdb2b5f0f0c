-- Coded measurement rows, all text.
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
)
SELECT c1 AS "ID", c2 AS "Code", c3 AS "Value", c4 AS "Date"
FROM judged WHERE NOT too_many AND bad_column IS NULL

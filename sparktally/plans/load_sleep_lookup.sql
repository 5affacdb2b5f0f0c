-- Sleep guide rows.
WITH data_lines AS (
    SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS stripped
    FROM sleep_guide_lines
    WHERE NOT contains(line, 'Age_Group,Min_Age,Max_Age,Min_Sleep_Hours_Per_Day,Max_Sleep_Hours_Per_Day') AND length(line) > 0
), split_lines AS (
    SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS p FROM data_lines
), fields AS (
    SELECT path, line_no, line, len(p) AS n,
           nullif(p[1], '') AS c1,
           nullif(p[2], '') AS c2,
           nullif(p[3], '') AS c3,
           nullif(p[4], '') AS c4,
           nullif(p[5], '') AS c5
    FROM split_lines
), judged AS (
    SELECT *, n > 5 AS too_many,
           CASE WHEN NOT (c2 IS NULL OR (regexp_full_match(c2, '[+-]?[0-9]+') AND try_cast(c2 AS BIGINT) IS NOT NULL)) THEN 'Min_Age'
             WHEN NOT (c3 IS NULL OR (regexp_full_match(c3, '[+-]?[0-9]+') AND try_cast(c3 AS BIGINT) IS NOT NULL)) THEN 'Max_Age'
             WHEN NOT (c4 IS NULL OR (regexp_full_match(c4, '[+-]?[0-9]+') AND try_cast(c4 AS BIGINT) IS NOT NULL)) THEN 'Min_Sleep_Hours_Per_Day'
             WHEN NOT (c5 IS NULL OR (regexp_full_match(c5, '[+-]?[0-9]+') AND try_cast(c5 AS BIGINT) IS NOT NULL)) THEN 'Max_Sleep_Hours_Per_Day' END AS bad_column
    FROM fields
)
SELECT c1 AS "Age_Group", CAST(c2 AS BIGINT) AS "Min_Age", CAST(c3 AS BIGINT) AS "Max_Age", CAST(c4 AS BIGINT) AS "Min_Sleep_Hours_Per_Day", CAST(c5 AS BIGINT) AS "Max_Sleep_Hours_Per_Day"
FROM judged WHERE NOT too_many AND bad_column IS NULL

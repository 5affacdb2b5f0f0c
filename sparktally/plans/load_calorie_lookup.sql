-- Calorie guide rows of the default file.
WITH data_lines AS (
    SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS stripped
    FROM calorie_guide_lines
    WHERE NOT contains(line, 'Gender,Min_Age,Max_Age,Sedentary,Moderately_Active,Active') AND length(line) > 0 AND path = 'fitness/guides/calories_part_a.csv'
), split_lines AS (
    SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS p FROM data_lines
), fields AS (
    SELECT path, line_no, line, len(p) AS n,
           nullif(p[1], '') AS c1,
           nullif(p[2], '') AS c2,
           nullif(p[3], '') AS c3,
           nullif(p[4], '') AS c4,
           nullif(p[5], '') AS c5,
           nullif(p[6], '') AS c6
    FROM split_lines
), judged AS (
    SELECT *, n > 6 AS too_many,
           CASE WHEN NOT (c2 IS NULL OR (regexp_full_match(c2, '[+-]?[0-9]+') AND try_cast(c2 AS BIGINT) IS NOT NULL)) THEN 'Min_Age'
             WHEN NOT (c3 IS NULL OR (regexp_full_match(c3, '[+-]?[0-9]+') AND try_cast(c3 AS BIGINT) IS NOT NULL)) THEN 'Max_Age'
             WHEN NOT (c4 IS NULL OR (regexp_full_match(c4, '[+-]?[0-9]+') AND try_cast(c4 AS BIGINT) IS NOT NULL)) THEN 'Sedentary'
             WHEN NOT (c5 IS NULL OR (regexp_full_match(c5, '[+-]?[0-9]+') AND try_cast(c5 AS BIGINT) IS NOT NULL)) THEN 'Moderately_Active'
             WHEN NOT (c6 IS NULL OR (regexp_full_match(c6, '[+-]?[0-9]+') AND try_cast(c6 AS BIGINT) IS NOT NULL)) THEN 'Active' END AS bad_column
    FROM fields
)
SELECT c1 AS "Gender", CAST(c2 AS BIGINT) AS "Min_Age", CAST(c3 AS BIGINT) AS "Max_Age", CAST(c4 AS BIGINT) AS "Sedentary", CAST(c5 AS BIGINT) AS "Moderately_Active", CAST(c6 AS BIGINT) AS "Active"
FROM judged WHERE NOT too_many AND bad_column IS NULL

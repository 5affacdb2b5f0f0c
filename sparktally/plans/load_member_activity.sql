-- Typed member activity rows of every line that loads.
WITH data_lines AS (
    SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS stripped
    FROM activity_lines
    WHERE NOT contains(line, 'Member_ID,First_Name,Last_Name,Gender,Birth_Date,Height,Weight,Hours_Sleep,Calories_Consumed,Exercise_Calories_Burned,Date') AND length(line) > 0
), split_lines AS (
    SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS p FROM data_lines
), fields AS (
    SELECT path, line_no, line, len(p) AS n,
           nullif(p[1], '') AS c1,
           nullif(p[2], '') AS c2,
           nullif(p[3], '') AS c3,
           nullif(p[4], '') AS c4,
           nullif(p[5], '') AS c5,
           nullif(p[6], '') AS c6,
           nullif(p[7], '') AS c7,
           nullif(p[8], '') AS c8,
           nullif(p[9], '') AS c9,
           nullif(p[10], '') AS c10,
           nullif(p[11], '') AS c11
    FROM split_lines
), judged AS (
    SELECT *, n > 11 AS too_many,
           CASE WHEN NOT (c1 IS NULL OR (regexp_full_match(c1, '[+-]?[0-9]+') AND try_cast(c1 AS BIGINT) IS NOT NULL)) THEN 'Member_ID'
             WHEN NOT (c5 IS NULL OR (regexp_full_match(c5, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(c5, '%Y-%m-%d') IS NOT NULL)) THEN 'Birth_Date'
             WHEN NOT (c6 IS NULL OR (regexp_full_match(c6, '[+-]?[0-9]+') AND try_cast(c6 AS BIGINT) IS NOT NULL)) THEN 'Height'
             WHEN NOT (c7 IS NULL OR (regexp_full_match(c7, '[+-]?[0-9]+') AND try_cast(c7 AS BIGINT) IS NOT NULL)) THEN 'Weight'
             WHEN NOT (c8 IS NULL OR (regexp_full_match(c8, '[+-]?[0-9]+') AND try_cast(c8 AS BIGINT) IS NOT NULL)) THEN 'Hours_Sleep'
             WHEN NOT (c9 IS NULL OR (regexp_full_match(c9, '[+-]?[0-9]+') AND try_cast(c9 AS BIGINT) IS NOT NULL)) THEN 'Calories_Consumed'
             WHEN NOT (c10 IS NULL OR (regexp_full_match(c10, '[+-]?[0-9]+') AND try_cast(c10 AS BIGINT) IS NOT NULL)) THEN 'Exercise_Calories_Burned'
             WHEN NOT (c11 IS NULL OR (regexp_full_match(c11, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(c11, '%Y-%m-%d') IS NOT NULL)) THEN 'Date' END AS bad_column
    FROM fields
)
SELECT CAST(c1 AS BIGINT) AS "Member_ID", c2 AS "First_Name", c3 AS "Last_Name", c4 AS "Gender", CAST(strptime(c5, '%Y-%m-%d') AS DATE) AS "Birth_Date", CAST(c6 AS BIGINT) AS "Height", CAST(c7 AS BIGINT) AS "Weight", CAST(c8 AS BIGINT) AS "Hours_Sleep", CAST(c9 AS BIGINT) AS "Calories_Consumed", CAST(c10 AS BIGINT) AS "Exercise_Calories_Burned", CAST(strptime(c11, '%Y-%m-%d') AS DATE) AS "Date"
FROM judged WHERE NOT too_many AND bad_column IS NULL

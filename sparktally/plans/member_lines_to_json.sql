-- Compact JSON of every member data line with 11 or more fields and integer number columns.
WITH data_lines AS (
    SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p
    FROM activity_lines
    WHERE NOT contains(line, 'Member_ID,First_Name,Last_Name,Gender,Birth_Date,Height,Weight,Hours_Sleep,Calories_Consumed,Exercise_Calories_Burned,Date')
      AND length(line) > 0
), ok AS (
    SELECT * FROM data_lines
    WHERE len(p) >= 11
      AND list_bool_and([regexp_full_match(p[i], '[+-]?[0-9]+') AND try_cast(p[i] AS BIGINT) IS NOT NULL FOR i IN [1, 6, 7, 8, 9, 10]])
)
SELECT path, line_no,
       '{"Member_ID":' || CAST(CAST(p[1] AS BIGINT) AS VARCHAR)
       || ',"First_Name":' || to_json(p[2]) || ',"Last_Name":' || to_json(p[3]) || ',"Gender":' || to_json(p[4])
       || ',"Birth_Date":' || to_json(p[5])
       || ',"Height":' || CAST(CAST(p[6] AS BIGINT) AS VARCHAR) || ',"Weight":' || CAST(CAST(p[7] AS BIGINT) AS VARCHAR)
       || ',"Hours_Sleep":' || CAST(CAST(p[8] AS BIGINT) AS VARCHAR)
       || ',"Calories_Consumed":' || CAST(CAST(p[9] AS BIGINT) AS VARCHAR)
       || ',"Exercise_Calories_Burned":' || CAST(CAST(p[10] AS BIGINT) AS VARCHAR)
       || ',"Date":' || to_json(p[11]) || '}' AS value
FROM ok

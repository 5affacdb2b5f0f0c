-- Occurrences of each word (maximal run of Unicode letters, case kept).
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
GROUP BY word

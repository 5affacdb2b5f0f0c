-- Word counts of the words matching Flourish|stomach in full.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)
WHERE regexp_full_match(word, 'Flourish|stomach')
GROUP BY word

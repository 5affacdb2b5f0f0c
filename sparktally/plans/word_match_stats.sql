-- Distinct words matching Flourish|stomach in full, and the rest.
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach')) AS matched_words,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach')) AS unmatched_words
FROM (SELECT DISTINCT unnest(regexp_extract_all(line, '\p{L}+')) AS word FROM text_lines)

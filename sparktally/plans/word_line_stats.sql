-- Line count, blank lines and the line-length distribution in code points.
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS empty_lines,
       CAST(min(length(line)) AS BIGINT) AS min_length,
       CAST(max(length(line)) AS BIGINT) AS max_length,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS sum_length,
       sum(length(line)) / count(*) AS mean_length
FROM text_lines

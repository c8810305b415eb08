SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS position, word, count(*) AS n,
       count(DISTINCT line_id) AS lines
FROM (SELECT line_id, bucket_name, unnest(words) AS word FROM parsed_archive)
WHERE bucket_name BETWEEN '2025-03-31-19-00' AND '2025-03-31-19-59'
GROUP BY word
QUALIFY position <= 100

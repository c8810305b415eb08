SELECT end_ms - 10000 AS label_ms,
       (row_number() OVER (PARTITION BY end_ms ORDER BY count(*) DESC, word))::INTEGER AS position, word, count(*) AS n
FROM record_words
WHERE newest_before_ms IS NULL OR end_ms - 1 > newest_before_ms - 60000
GROUP BY end_ms, word
QUALIFY position <= 10

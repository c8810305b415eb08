SELECT end_ms - 10000 AS label_ms, list({word: word, n: n} ORDER BY n DESC, word)[1:10] AS top_words
FROM (SELECT end_ms, word, count(*) AS n FROM record_words GROUP BY ALL)
GROUP BY ALL

SELECT end_ms - 60000 AS window_start_ms, word, count(*) AS n FROM record_words GROUP BY ALL

SELECT window_start_ms, count(*) AS total_words, count(DISTINCT word) AS distinct_words
FROM (SELECT word, pane_ms - unnest(range(0, 60000, 10000)) AS window_start_ms FROM status_words)
GROUP BY ALL

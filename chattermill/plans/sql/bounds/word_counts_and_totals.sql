SELECT floor(timestamp_ms / 600000)::BIGINT * 600000 AS window_start_ms, word, count(*) AS n,
       sum(n) OVER (PARTITION BY window_start_ms) AS total_words
FROM status_words
GROUP BY window_start_ms, word

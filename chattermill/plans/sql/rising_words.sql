WITH counts AS (
    SELECT floor(timestamp_ms / 300000)::BIGINT * 300000 AS window_start_ms, word, count(*) AS n
    FROM status_words
    GROUP BY ALL
), grown AS (
    SELECT later.*, coalesce(earlier.n, 0) AS previous_n, (later.n + 1) / (previous_n + 1) AS growth
    FROM counts AS later
    LEFT JOIN counts AS earlier
        ON earlier.word = later.word AND earlier.window_start_ms = later.window_start_ms - 300000
)
SELECT window_start_ms,
       (row_number() OVER (PARTITION BY window_start_ms ORDER BY growth DESC, n DESC, word))::INTEGER AS position,
       word, n, previous_n, growth
FROM grown
WHERE n >= 3 AND n > previous_n
QUALIFY position <= 10

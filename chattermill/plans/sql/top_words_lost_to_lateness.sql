WITH counts AS (
    SELECT end_ms - 10000 AS label_ms, word, count(*) AS n,
           count(*) FILTER (newest_before_ms IS NULL OR end_ms - 1 > newest_before_ms - 60000) AS live_n
    FROM record_words
    GROUP BY ALL
)
SELECT label_ms, (row_number() OVER (PARTITION BY label_ms ORDER BY n DESC, word))::INTEGER AS position, word, n
FROM counts
QUALIFY position <= 10 AND (live_n = 0 OR row_number() OVER (PARTITION BY label_ms ORDER BY live_n DESC, word) > 10)

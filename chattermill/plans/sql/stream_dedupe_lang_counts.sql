WITH messages AS (SELECT timestamp_ms, author.lang AS lang FROM distinct_statuses WHERE author.lang IS NOT NULL)
SELECT floor(timestamp_ms / 10000)::BIGINT * 10000 AS window_start_ms, lang, count(*) AS doc_count
FROM messages
WHERE window_start_ms + 10000 <= (SELECT max(timestamp_ms) - 60000 FROM messages)
GROUP BY ALL

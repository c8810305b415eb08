WITH paused AS (
    SELECT user_id, timestamp_ms, text,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS pause_ms,
           count(*) OVER (PARTITION BY user_id, floor(timestamp_ms / 60000)) AS in_minute
    FROM distinct_statuses
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, count(*) AS messages,
       count(DISTINCT text) AS distinct_texts, max(in_minute) AS peak_per_minute
FROM (
    SELECT *, count(*) FILTER (pause_ms >= 300000) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS spell
    FROM paused
)
GROUP BY user_id, spell
HAVING messages >= 5

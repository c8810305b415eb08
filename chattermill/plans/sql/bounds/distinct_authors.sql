SELECT grain, coalesce(floor(timestamp_ms / size_ms)::BIGINT * size_ms, 0) AS bucket_ms, author.lang,
       count(*) AS messages, count(DISTINCT user_id) AS authors
FROM (SELECT *, unnest(['minute', 'hour', 'all']) AS grain, unnest([60000, 3600000, NULL]) AS size_ms FROM statuses)
WHERE user_id IS NOT NULL AND author.lang IS NOT NULL
GROUP BY ALL

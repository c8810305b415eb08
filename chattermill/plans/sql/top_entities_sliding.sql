WITH uses AS (
    SELECT status_id, timestamp_ms, 'hashtag' AS kind, unnest(tags) AS item FROM distinct_statuses
    UNION SELECT status_id, timestamp_ms, 'url', unnest(entities.urls) FROM statuses
    UNION SELECT status_id, timestamp_ms, 'mention', unnest(entities.user_mentions).id::VARCHAR FROM statuses
)
SELECT window_start_ms, kind,
       (row_number() OVER (PARTITION BY window_start_ms, kind ORDER BY count(*) DESC, item))::INTEGER AS position,
       item, count(*) AS n
FROM (SELECT *, (floor(timestamp_ms / 60000)::BIGINT - unnest(range(5))) * 60000 AS window_start_ms FROM uses)
WHERE item IS NOT NULL
GROUP BY window_start_ms, kind, item
QUALIFY position <= 10

SELECT partition_id, floor(arrival_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       list_sort(list(arrival_ms - event_ms)) AS delays_ms
FROM valid_records
WHERE event_ms > 0
GROUP BY ALL

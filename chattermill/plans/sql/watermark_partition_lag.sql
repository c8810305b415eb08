WITH heard AS (
    SELECT partition_id, floor(arrival_ms / 60000)::BIGINT * 60000 AS heard_ms, max(event_ms) AS newest_ms
    FROM valid_records
    GROUP BY ALL
), standing AS (
    SELECT minute_ms, partition_id, max(newest_ms) - 60000 AS watermark_ms,
           max(watermark_ms) OVER (PARTITION BY minute_ms) AS high_ms
    FROM (SELECT DISTINCT heard_ms AS minute_ms FROM heard) JOIN heard ON heard_ms <= minute_ms
    GROUP BY minute_ms, partition_id
)
SELECT minute_ms, count(*) AS partitions, min(watermark_ms) AS low_ms, high_ms,
       first(partition_id ORDER BY watermark_ms, partition_id) AS slowest_partition,
       count(*) FILTER (watermark_ms < high_ms - 60000) AS behind
FROM standing
GROUP BY minute_ms, high_ms

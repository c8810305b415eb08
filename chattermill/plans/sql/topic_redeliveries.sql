SELECT status_id, count(*) AS deliveries, count(DISTINCT partition_id) AS partitions,
       first(record_id ORDER BY appended_at, record_id) AS first_record_id, max(arrival_ms) - min(arrival_ms) AS span_ms
FROM parsed_records
WHERE status_id IS NOT NULL
GROUP BY status_id
HAVING deliveries > 1

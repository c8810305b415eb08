SELECT event_bucket, count(*) AS lines, count(*) FILTER (bucket_name <> event_bucket) AS moved,
       count(DISTINCT bucket_name) AS source_buckets
FROM (SELECT *, strftime(epoch_ms(event_ms), '%Y-%m-%d-%H-%M') AS event_bucket FROM parsed_archive WHERE in_range)
WHERE 'timestamp_ms' IN keys
GROUP BY ALL

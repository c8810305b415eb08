SELECT lang, strftime(epoch_ms(event_ms), '%Y-%m-%d-%H-%M') AS bucket_name, count(*) AS lines,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM counted_records
WHERE lang IN ('en', 'es', 'ja')
GROUP BY ALL

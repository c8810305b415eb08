SELECT pane_ms AS window_start_ms, lang, count(*) AS doc_count,
       nullif(count(*) FILTER (delivery = 1), 0) AS first_count
FROM counted_records
WHERE delivery = 1 OR first_watermark_ms IS NULL OR pane_ms + 10000 > first_watermark_ms + 60000 - 600000
GROUP BY ALL

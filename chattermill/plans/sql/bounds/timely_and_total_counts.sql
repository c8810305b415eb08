SELECT pane_ms AS window_start_ms, lang,
       count(*) FILTER ((event_ms < newest_before_ms - 60000) IS NOT TRUE) AS timely, count(*) AS total
FROM counted_records
WHERE pane_ms + 10000 <= last_watermark_ms
GROUP BY ALL

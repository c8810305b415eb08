SELECT 'archive' AS sink, event_minute_ms AS at_ms, lang AS item, count(*) AS n,
       nullif(count(*) FILTER (delivery = 1), 0) AS first_n
FROM counted_records WHERE lang = 'en' GROUP BY ALL
UNION ALL
SELECT 'stats', pane_ms, lang, count(*),
       nullif(count(*) FILTER (delivery = 1 AND pane_ms + 10000 <= first_watermark_ms), 0)
FROM counted_records WHERE pane_ms + 10000 <= last_watermark_ms GROUP BY ALL

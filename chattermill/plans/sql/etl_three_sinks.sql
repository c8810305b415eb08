SELECT 'archive' AS sink, event_minute_ms AS at_ms, lang AS item, count(*) AS n
FROM counted_records WHERE lang = 'en' GROUP BY ALL
UNION ALL
SELECT 'stats', pane_ms, lang, count(*)
FROM counted_records WHERE pane_ms + 10000 <= last_watermark_ms GROUP BY ALL
UNION ALL
SELECT 'words', end_ms - 10000, word, count(*) AS n
FROM record_words WHERE end_ms <= last_watermark_ms GROUP BY end_ms, word
QUALIFY row_number() OVER (PARTITION BY end_ms ORDER BY n DESC, word) <= 10

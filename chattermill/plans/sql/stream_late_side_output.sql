SELECT record_id, lang, event_ms, pane_ms AS window_start_ms, first_watermark_ms AS watermark_ms
FROM counted_records
WHERE delivery = 2 AND pane_ms + 10000 <= first_watermark_ms

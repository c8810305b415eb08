SELECT record_id, event_ms, watermark_ms, watermark_ms - event_ms AS lateness_ms,
       pane_ms + 9999 <= watermark_ms AS missed_tumbling,
       len([panes FOR panes IN [1, 2, 3, 4, 5, 6] IF pane_ms + panes * 10000 - 1 <= watermark_ms])::INTEGER
           AS missed_sliding
FROM (SELECT *, newest_before_ms - 60000 AS watermark_ms FROM valid_records)
WHERE event_ms < watermark_ms

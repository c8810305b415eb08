SELECT stage, event_ms, count(*) AS lines
FROM counted_records JOIN (VALUES ('run', 1), ('replay', 1), ('resume', 2)) stages(stage, delivered)
    ON delivery <= delivered
WHERE lang = 'en'
GROUP BY ALL

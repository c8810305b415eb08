SELECT pane_ms AS window_start_ms, lang, count(*) FILTER (is_dropped IS NOT TRUE) AS kept,
       count(*) FILTER (is_dropped) AS dropped
FROM (SELECT *, pane_ms + 9999 <= newest_before_ms - 60000 AS is_dropped FROM counted_records)
GROUP BY ALL

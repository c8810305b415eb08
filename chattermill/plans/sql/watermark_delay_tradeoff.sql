SELECT delay_s, count(lang) AS records, count(*) FILTER (event_ms < newest_before_ms - delay_s * 1000) AS late,
       count(*) FILTER (pane_ms + 9999 <= newest_before_ms - delay_s * 1000) AS dropped,
       dropped / nullif(records, 0) AS dropped_share
FROM unnest([0, 10, 30, 60, 120, 300, 900]) AS delays(delay_s) LEFT JOIN counted_records ON true
GROUP BY delay_s

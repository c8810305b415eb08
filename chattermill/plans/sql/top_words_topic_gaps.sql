WITH labels AS (
    SELECT label_ms + 10000 AS gap_start_ms, lead(label_ms) OVER by_time AS gap_end_ms,
           row_number() OVER by_time AS place
    FROM (SELECT DISTINCT label_ms FROM published_entries)
    WINDOW by_time AS (ORDER BY label_ms)
)
SELECT gap_start_ms, gap_end_ms, ceil((gap_end_ms - gap_start_ms) / 10000)::BIGINT AS missing_windows,
       place - lag(place, 1, 0) OVER (ORDER BY place) AS windows_before
FROM labels
WHERE gap_end_ms > gap_start_ms

-- With the greatest event time before each record, and the watermarks after the first delivery and at the end.
SELECT *,
       max(event_ms) OVER (ORDER BY appended_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before_ms,
       max(event_ms) FILTER (delivery = 1) OVER () - 60000 AS first_watermark_ms,
       max(event_ms) OVER () - 60000 AS last_watermark_ms
FROM parsed_records
WHERE reason IS NULL

-- The language counts of a job that is stopped between the two deliveries.
SELECT pane_ms AS window_start_ms, lang, count(*) AS doc_count,
       CASE WHEN pane_ms + 10000 <= first_watermark_ms THEN 1 ELSE 2 END AS closed_by
FROM counted_records
WHERE pane_ms + 10000 <= last_watermark_ms AND delivery <= closed_by
GROUP BY ALL

-- The top words of a job that is stopped between the two deliveries.
SELECT end_ms, word, count(*) AS n, CASE WHEN end_ms <= first_watermark_ms THEN 1 ELSE 2 END AS closed_by
FROM record_words
WHERE end_ms <= last_watermark_ms AND delivery <= closed_by
GROUP BY end_ms, word, closed_by
QUALIFY row_number() OVER (PARTITION BY end_ms ORDER BY n DESC, word) <= 10

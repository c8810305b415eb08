WITH reported AS (
    SELECT window_start_ms,
           count(*) OVER (ORDER BY window_start_ms RANGE BETWEEN 300000 PRECEDING AND 10000 PRECEDING)
               AS baseline_windows
    FROM (SELECT DISTINCT window_start_ms FROM stats_docs)
), totals AS (
    SELECT *, coalesce(sum(doc_count) OVER baseline, 0) AS total
    FROM latest_documents
    WINDOW baseline AS (PARTITION BY lang ORDER BY window_start_ms RANGE BETWEEN 300000 PRECEDING AND 10000 PRECEDING)
)
SELECT window_start_ms, lang, doc_count, baseline_windows, total / baseline_windows AS baseline_mean
FROM totals JOIN reported USING (window_start_ms)
WHERE baseline_windows >= 3 AND doc_count >= 10 AND 2 * doc_count * baseline_windows >= 5 * total

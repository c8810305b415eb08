SELECT window_start_ms, lang, coalesce(n, target.doc_count) AS doc_count, target.doc_count AS previous_count,
       CASE WHEN n IS NULL THEN 'kept' WHEN target.doc_count IS NULL THEN 'inserted'
            WHEN n = target.doc_count THEN 'confirmed' ELSE 'updated' END AS action
FROM latest_documents AS target
FULL JOIN (SELECT pane_ms AS window_start_ms, lang, count(*) AS n FROM counted_records GROUP BY ALL)
    USING (window_start_ms, lang)

SELECT window_start_ms, lang, latest.doc_id, latest.doc_count, count(*) AS copies,
       min(copy.doc_count) AS min_count, max(copy.doc_count) AS max_count
FROM latest_documents AS latest JOIN stats_docs AS copy USING (window_start_ms, lang)
GROUP BY ALL

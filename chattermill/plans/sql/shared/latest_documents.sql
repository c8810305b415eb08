SELECT * FROM stats_docs
QUALIFY row_number() OVER (PARTITION BY window_start_ms, lang ORDER BY indexed_at DESC, doc_id DESC) = 1

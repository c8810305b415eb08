SELECT window_start_ms, lang, doc_count FROM resumed_counts

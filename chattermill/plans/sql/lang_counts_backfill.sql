SELECT pane_ms AS window_start_ms, lang, count(*) AS doc_count FROM counted_records GROUP BY ALL

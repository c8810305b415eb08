SELECT record_id, label_ms, position, word, n FROM published_entries

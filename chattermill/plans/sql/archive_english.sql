SELECT status_id, event_ms, text FROM counted_records WHERE lang = 'en'

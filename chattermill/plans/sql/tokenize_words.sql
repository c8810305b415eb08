SELECT record_id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS word FROM counted_records

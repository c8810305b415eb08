SELECT *, floor(epoch_us(received_at) / 1000)::BIGINT AS received_ms, text IS NOT NULL AS is_kept
FROM feed_lines JOIN parsed_texts ON origin = 'feed' AND id = line_id

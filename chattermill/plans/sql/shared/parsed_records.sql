SELECT *, floor(epoch_us(appended_at) / 1000)::BIGINT AS arrival_ms,
       CASE WHEN appended_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 1 ELSE 2 END AS delivery
FROM topic_records JOIN parsed_texts ON origin = 'topic' AND id = record_id

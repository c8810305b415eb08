SELECT partition_id, log_offset,
       (row_number() OVER (PARTITION BY partition_id ORDER BY log_offset DESC))::INTEGER AS position, payload
FROM topic_records
QUALIFY position <= 20

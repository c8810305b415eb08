SELECT record_id, partition_id, log_offset, reason, payload FROM parsed_records WHERE reason IS NOT NULL

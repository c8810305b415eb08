SELECT line_id, line AS payload FROM parsed_feed WHERE is_kept

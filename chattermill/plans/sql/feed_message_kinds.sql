SELECT floor(received_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank' WHEN NOT is_object THEN reason
            WHEN is_kept THEN 'status' WHEN 'delete' IN keys THEN 'delete' WHEN 'limit' IN keys THEN 'limit'
            ELSE 'other' END AS kind,
       count(*) AS lines, sum(length(line))::BIGINT AS chars
FROM parsed_feed
GROUP BY ALL

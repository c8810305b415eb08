SELECT timestamp_ms, floor(timestamp_ms / 10000)::BIGINT * 10000 AS pane_ms, user_id, author.lang AS lang,
       unnest(string_split(rtrim(text, ' '), ' ')) AS word
FROM statuses
WHERE NOT regexp_full_match(text, ' +')

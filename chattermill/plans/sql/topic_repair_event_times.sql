SELECT record_id, created_ms AS event_ms, lang, text
FROM (
    SELECT *, epoch_ms(try_strptime(members[list_position(keys, 'created_at')] ->> '$', '%a %b %d %H:%M:%S %z %Y'))
                  AS created_ms
    FROM parsed_records
)
WHERE text IS NOT NULL AND reason IS NOT NULL AND created_ms IS NOT NULL

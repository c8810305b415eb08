-- The entries of the well-formed top-words messages.
WITH parts AS (
    SELECT record_id, appended_at,
           unnest(regexp_extract(payload, '^(.{28}) - \((.{28}),\[(\([^ ]*,\d+\)(?:, \([^ ]*,\d+\))*)\]\)$',
                                 ['label', 'label_again', 'body']))
    FROM top_word_records
), entries AS (
    SELECT record_id, appended_at, epoch_ms(try_strptime(label, '%a %b %d %H:%M:%S UTC %Y')) AS label_ms,
           unnest(string_split(body || ',', ' ')) AS entry,
           generate_subscripts(string_split(body, ' '), 1)::INTEGER AS position
    FROM parts
    WHERE label = label_again
)
SELECT record_id, appended_at, label_ms, position, regexp_extract(entry, '(?s)^\((.*),\d+\),$', 1) AS word,
       regexp_extract(entry, '(\d+)\),$', 1)::BIGINT AS n
FROM entries
WHERE label_ms IS NOT NULL

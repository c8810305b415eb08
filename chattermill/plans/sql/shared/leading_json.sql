-- The JSON value that each stored text starts with; null if there is none.
SELECT origin, id,
       CASE WHEN json_valid(body) THEN body
            WHEN regexp_matches(body, '^\s*(true|false|null|-?\d|"(\\.|[^"\\])*")') THEN 'true'
            ELSE [prefix FOR prefix IN [array_to_string(pieces[1:n], '') FOR n IN generate_series(1, len(pieces))]
                  IF json_valid(prefix)][1]
       END::JSON AS value
FROM (
    SELECT *, regexp_extract_all(body, '[^}\]]*[}\]]') AS pieces
    FROM (
        SELECT 'topic' AS origin, record_id AS id, payload AS body FROM topic_records
        UNION ALL SELECT 'feed', line_id, line FROM feed_lines
        UNION ALL SELECT 'archive', line_id, line FROM archive_lines
    )
)

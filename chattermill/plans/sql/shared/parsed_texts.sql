-- What the jobs read from each stored text. Members are listed backwards, so a search finds the last of equal keys.
WITH top AS (
    SELECT origin, id, json_type(value) AS json_kind,
           list_reverse(json_keys(value)) AS keys, list_reverse(json_extract(value, '$.*')) AS members,
           members[list_position(keys, 'id')] AS id_value,
           members[list_position(keys, 'text')] AS text_value,
           members[list_position(keys, 'timestamp_ms')] AS time_value,
           members[list_position(keys, 'user')] AS user_value
    FROM leading_json
), nested AS (
    SELECT *, list_reverse(json_keys(user_value)) AS user_keys,
           list_reverse(json_extract(user_value, '$.*')) AS user_members,
           user_members[list_position(user_keys, 'lang')] AS lang_value
    FROM top
)
SELECT origin, id, keys, members, user_keys, user_members,
       coalesce(try_cast(trunc(try_cast(time_value ->> '$' AS DECIMAL(38, 12))) AS BIGINT), 0) AS event_ms,
       event_ms BETWEEN -4e15 AND 4e15 AS in_range,
       CASE WHEN json_kind IS NULL THEN 'malformed' WHEN json_kind <> 'OBJECT' THEN 'not_object'
            WHEN time_value IS NULL THEN 'no_timestamp' WHEN text_value IS NULL THEN 'no_text'
            WHEN NOT in_range THEN 'time_out_of_range' END AS reason,
       json_kind IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       CASE WHEN json_type(id_value) LIKE '%BIGINT' THEN try_cast(id_value ->> '$' AS BIGINT) END AS status_id,
       CASE WHEN in_range THEN floor(event_ms / 10000)::BIGINT * 10000 END AS pane_ms,
       CASE WHEN in_range THEN floor(event_ms / 60000)::BIGINT * 60000 END AS event_minute_ms,
       CASE json_type(text_value) WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE text_value ->> '$' END AS text,
       CASE json_type(lang_value) WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE lang_value ->> '$' END AS lang,
       json_type(lang_value) = 'NULL' AS lang_is_null,
       CASE WHEN regexp_full_match(text, ' +') THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS words
FROM nested

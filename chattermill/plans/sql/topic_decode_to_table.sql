WITH leaves AS (
    SELECT record_id, event_ms, status_id, keys, user_keys,
           [if(json_type(item) = 'VARCHAR', item ->> '$', NULL) FOR item IN members] AS strings,
           [if(json_type(item) = 'VARCHAR', item ->> '$', NULL) FOR item IN user_members] AS user_strings,
           [if(json_type(item) LIKE '%BIGINT', try_cast(item AS BIGINT), NULL) FOR item IN members] AS ints,
           [if(json_type(item) LIKE '%BIGINT', try_cast(item AS BIGINT), NULL) FOR item IN user_members] AS user_ints,
           members[list_position(keys, 'entities')] -> 'hashtags' AS tags,
           members[list_position(keys, 'entities')] -> 'user_mentions' AS mentions
    FROM valid_records
)
SELECT record_id, event_ms,
       epoch_ms(try_strptime(strings[list_position(keys, 'created_at')], '%a %b %d %H:%M:%S %z %Y')) AS created_ms,
       status_id, ints[list_position(keys, 'in_reply_to_status_id')] AS parent_id,
       user_ints[list_position(user_keys, 'id')] AS user_id,
       user_strings[list_position(user_keys, 'screen_name')] AS screen_name,
       user_ints[list_position(user_keys, 'followers_count')] AS followers_count,
       user_strings[list_position(user_keys, 'lang')] AS profile_lang,
       strings[list_position(keys, 'lang')] AS detected_lang, strings[list_position(keys, 'text')] AS text,
       CASE WHEN json_type(tags) = 'ARRAY' THEN
           [if(json_type(tag, 'text') = 'VARCHAR', tag ->> 'text', NULL) FOR tag IN json_extract(tags, '$[*]')]
       END AS hashtags,
       CASE WHEN json_type(mentions) = 'ARRAY' THEN
           [if(json_type(mention, 'id') LIKE '%BIGINT', try_cast(mention ->> 'id' AS BIGINT), NULL)
            FOR mention IN json_extract(mentions, '$[*]')]
       END AS mention_ids
FROM leaves

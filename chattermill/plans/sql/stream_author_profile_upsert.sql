SELECT user_id, status_id, timestamp_ms AS last_ms, author.screen_name, author.lang AS profile_lang,
       author.followers_count, min(timestamp_ms) OVER (PARTITION BY user_id) AS first_ms
FROM statuses
WHERE user_id IS NOT NULL AND author IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, status_id DESC) = 1

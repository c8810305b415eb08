WITH marked AS (
    SELECT user_id, timestamp_ms, status_id, author.lang AS profile_lang,
           author.lang IS DISTINCT FROM lag(author.lang) OVER (PARTITION BY user_id ORDER BY timestamp_ms, status_id)
               AS changes
    FROM distinct_statuses
    WHERE user_id IS NOT NULL AND author.lang IS NOT NULL
), versioned AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY user_id ORDER BY timestamp_ms, status_id) AS version
    FROM marked
)
SELECT user_id, version, profile_lang AS lang, min(timestamp_ms) AS valid_from_ms,
       lead(min(timestamp_ms)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to_ms, count(*) AS messages
FROM versioned
GROUP BY user_id, version, profile_lang

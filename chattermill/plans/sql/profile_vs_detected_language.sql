SELECT *, messages / sum(messages) OVER (PARTITION BY profile_lang) AS share_of_profile,
       messages / sum(messages) OVER (PARTITION BY detected_lang) AS share_of_detected
FROM (
    SELECT coalesce(author.lang, '(none)') AS profile_lang, coalesce(lang, '(none)') AS detected_lang,
           count(*) AS messages, count(DISTINCT user_id) AS authors
    FROM distinct_statuses
    GROUP BY ALL
)

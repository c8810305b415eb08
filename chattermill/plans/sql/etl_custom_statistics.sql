WITH dated AS (
    SELECT delivery,
           epoch_ms(try_strptime(members[list_position(keys, 'created_at')] ->> '$', '%a %b %d %H:%M:%S %z %Y'))
               AS created_ms,
           user_members[list_position(user_keys, 'time_zone')] AS zone,
           user_members[list_position(user_keys, 'followers_count')] AS reached
    FROM parsed_records
    WHERE text IS NOT NULL AND created_ms IS NOT NULL
), watermarked AS (
    SELECT *, floor(created_ms / 10000)::BIGINT * 10000 AS window_start_ms,
           max(created_ms) FILTER (delivery = 1) OVER () - 60000 AS first_watermark_ms,
           max(created_ms) OVER () - 60000 AS last_watermark_ms
    FROM dated
)
SELECT window_start_ms,
       CASE json_type(zone) WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
            ELSE zone ->> '$' END AS time_zone,
       count(*) AS messages,
       coalesce(sum(try_cast(reached ->> '$' AS BIGINT)) FILTER (json_type(reached) LIKE '%BIGINT'), 0)::BIGINT
           AS followers
FROM watermarked
WHERE zone IS NOT NULL AND window_start_ms + 10000 <= last_watermark_ms
  AND (delivery = 1 OR (window_start_ms + 10000 <= first_watermark_ms) IS NOT TRUE)
GROUP BY ALL

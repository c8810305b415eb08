WITH firsts AS (
    SELECT status_id, event_ms, pane_ms,
           [CASE WHEN json_type(value) LIKE '%BIGINT' THEN try_cast(value ->> '$' AS BIGINT) END FOR value IN [
               members[list_position(keys, 'retweeted_status')] -> '$.id',
               user_members[list_position(user_keys, 'id')],
               user_members[list_position(user_keys, 'followers_count')]]] AS integers,
           integers[1] AS original_id, integers[2] AS user_id, integers[3] AS followers
    FROM parsed_records
    WHERE reason IS NULL AND status_id IS NOT NULL AND event_ms > 0
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY appended_at, record_id) = 1
), audiences AS (
    SELECT original_id, sum(followers) AS reach
    FROM (SELECT original_id, user_id, max(followers) AS followers FROM firsts WHERE user_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), peaks AS (
    SELECT original_id, max(n) AS peak
    FROM (SELECT original_id, pane_ms - 10000 * back, count(*) AS n FROM firsts, range(6) steps(back) GROUP BY ALL)
    GROUP BY ALL
)
SELECT original_id, original_id IN (SELECT status_id FROM firsts) AS original_seen, count(*) AS reposts,
       count(DISTINCT user_id) AS accounts, coalesce(max(reach), 0)::BIGINT AS reach,
       min(event_ms) AS first_ms, max(event_ms) AS last_ms, max(peak) AS peak
FROM firsts JOIN peaks USING (original_id) LEFT JOIN audiences USING (original_id)
GROUP BY original_id

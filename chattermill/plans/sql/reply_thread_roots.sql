WITH RECURSIVE posts AS MATERIALIZED (
    SELECT DISTINCT status_id, in_reply_to_status_id AS parent_id FROM statuses
), rooted AS (
    SELECT status_id, status_id AS root_id, 0::BIGINT AS depth, parent_id IS NULL AS complete
    FROM posts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT status_id FROM posts)
    UNION ALL
    SELECT posts.status_id, root_id, depth + 1, complete FROM rooted JOIN posts ON parent_id = rooted.status_id
)
SELECT status_id, root_id, depth, coalesce(complete, false) AS complete,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM posts LEFT JOIN rooted USING (status_id)

WITH notices AS (
    SELECT DISTINCT try_cast(named AS BIGINT) AS deleted_id
    FROM (SELECT members[list_position(keys, 'delete')] -> '$.status.id' AS named FROM parsed_feed)
    WHERE json_type(named) LIKE '%BIGINT'
)
SELECT bucket_name, count(*) AS lines_before, count(deleted_id) AS removed, lines_before - removed AS lines_after
FROM parsed_archive LEFT JOIN notices ON status_id = deleted_id
GROUP BY bucket_name

WITH notices AS (
    SELECT line_id, received_at, received_ms, try_cast(named AS BIGINT) AS status_id
    FROM (SELECT *, members[list_position(keys, 'delete')] -> '$.status.id' AS named FROM parsed_feed)
    WHERE json_type(named) LIKE '%BIGINT'
)
SELECT message.line_id, status_id, notice.line_id AS notice_line_id, notice.received_ms - message.received_ms AS lag_ms
FROM parsed_feed message JOIN notices notice USING (status_id)
WHERE message.is_kept AND abs(epoch_us(notice.received_at) - epoch_us(message.received_at)) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY message.line_id ORDER BY notice.received_at, notice.line_id) = 1

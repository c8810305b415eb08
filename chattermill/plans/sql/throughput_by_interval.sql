WITH seconds AS (
    SELECT floor(received_ms / 1000)::BIGINT AS second, count(*) AS lines, count(*) FILTER (is_kept) AS kept,
           sum(if(is_kept, strlen(line), 0)) AS bytes
    FROM parsed_feed
    GROUP BY ALL
), minutes AS (
    SELECT floor(second / 60)::BIGINT * 60000 AS minute_ms, sum(lines)::BIGINT AS lines, sum(kept)::BIGINT AS kept,
           sum(bytes)::BIGINT AS kept_bytes, max(kept) AS peak_per_s
    FROM seconds
    GROUP BY ALL
)
SELECT minute_ms, lines, kept, kept_bytes, kept / 60 AS kept_per_s, kept_bytes / 60 / 1048576 AS mb_per_s, peak_per_s,
       (sum(kept_bytes) OVER (ORDER BY minute_ms))::BIGINT AS total_bytes
FROM minutes

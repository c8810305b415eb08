WITH lines AS (
    SELECT *, members[list_position(keys, 'limit')] -> 'track' AS total,
           if(NOT is_kept AND json_type(total) LIKE '%BIGINT', try_cast(total AS BIGINT), NULL) AS track
    FROM parsed_feed
), steps AS (
    SELECT *, track - coalesce(lag(track IGNORE NULLS) OVER (ORDER BY received_at, line_id), 0) AS rise FROM lines
)
SELECT floor(received_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) FILTER (is_kept) AS kept,
       coalesce(sum(if(rise < 0, track, rise)), 0)::BIGINT AS withheld, kept / nullif(kept + withheld, 0) AS coverage
FROM steps
GROUP BY minute_ms

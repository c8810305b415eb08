SELECT partition_id, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT *, greatest(log_offset - lag(log_offset) OVER (PARTITION BY partition_id ORDER BY log_offset) - 1, 0) AS gap
    FROM topic_records
)
GROUP BY partition_id

SELECT partition_id, stop_offset, arg_min(reason, log_offset) AS reason,
       count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS good_before, count(reason) AS bad_records
FROM (
    SELECT *, min(log_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS stop_offset
    FROM parsed_records
)
GROUP BY partition_id, stop_offset

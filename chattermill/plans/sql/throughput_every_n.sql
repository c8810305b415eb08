WITH kept AS (
    SELECT row_number() OVER (ORDER BY received_at, line_id) AS ordinal, received_ms,
           length(regexp_replace(line, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units
    FROM parsed_feed
    WHERE is_kept
), marks AS (
    SELECT *, received_ms - lag(received_ms) OVER (PARTITION BY every_n ORDER BY ordinal) AS time_diff_ms
    FROM (SELECT *, unnest([5000, 20]) AS every_n FROM kept)
    WHERE ordinal % every_n = 0
)
SELECT every_n, ordinal, time_diff_ms, every_n * 1000 / nullif(time_diff_ms, 0) AS elements_per_s,
       elements_per_s * units / 1048576 AS mb_per_s, ordinal * units // 1073741824 AS gb_total
FROM marks
WHERE time_diff_ms IS NOT NULL

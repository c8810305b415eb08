-- Each word of each counted record, once for each of its six sliding windows.
SELECT word, pane_ms + ahead_ms AS end_ms, delivery, newest_before_ms, first_watermark_ms, last_watermark_ms
FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM counted_records),
     unnest([10000, 20000, 30000, 40000, 50000, 60000]) AS ends(ahead_ms)

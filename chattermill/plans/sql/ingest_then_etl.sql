WITH lines AS (
    SELECT *, reason IS NULL AND lang IS NOT NULL AS is_counted,
           max(event_ms) FILTER (reason IS NULL) OVER () - 60000 AS watermark_ms
    FROM parsed_feed
), indexed AS (
    SELECT pane_ms, lang FROM lines WHERE is_counted AND pane_ms + 10000 <= watermark_ms
), word_windows AS (
    SELECT unnest(generate_series(pane_ms + 10000, least(pane_ms + 60000, watermark_ms), 10000)) AS end_ms
    FROM lines
    WHERE is_counted AND len(words) > 0
)
SELECT 'read' AS stage, count(*) AS n FROM lines
UNION ALL SELECT 'published', count(*) FROM lines WHERE is_kept
UNION ALL SELECT 'quarantined', count(reason) FROM lines WHERE is_kept
UNION ALL SELECT 'counted', count(*) FROM lines WHERE is_counted
UNION ALL SELECT 'archived', count(*) FROM lines WHERE is_counted AND lang = 'en'
UNION ALL SELECT 'documents', count(DISTINCT (pane_ms, lang)) FROM indexed
UNION ALL SELECT 'indexed', count(*) FROM indexed
UNION ALL SELECT 'top_lists', count(DISTINCT end_ms) FROM word_windows

SELECT stop.delivery, 'archive' AS sink, count(lang) AS items, count(lang) AS total
FROM unnest([1, 2]) AS stop(delivery)
LEFT JOIN counted_records AS record ON record.delivery <= stop.delivery AND lang = 'en' GROUP BY ALL
UNION ALL
SELECT delivery, 'stats', count(doc_count), coalesce(sum(doc_count), 0)::BIGINT
FROM unnest([1, 2]) AS stop(delivery) LEFT JOIN resumed_counts ON closed_by <= delivery GROUP BY ALL
UNION ALL
SELECT delivery, 'words', count(DISTINCT end_ms), coalesce(sum(n), 0)::BIGINT
FROM unnest([1, 2]) AS stop(delivery) LEFT JOIN resumed_top_words ON closed_by <= delivery GROUP BY ALL

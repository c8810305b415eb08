WITH windows AS (
    SELECT window_start_ms, false AS all_languages, lang, doc_count FROM latest_documents
    UNION ALL SELECT window_start_ms, true, '*', sum(doc_count)::BIGINT FROM latest_documents GROUP BY ALL
)
SELECT grain, floor(window_start_ms / size_ms)::BIGINT * size_ms AS bucket_ms, all_languages, lang,
       sum(doc_count)::BIGINT AS total, count(*) AS windows, max(doc_count) AS peak
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS size_ms FROM windows
)
GROUP BY ALL

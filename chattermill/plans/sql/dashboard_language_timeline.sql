WITH ranked AS (
    SELECT lang, least(row_number() OVER (ORDER BY sum(doc_count) DESC, lang), 6)::INTEGER AS series
    FROM latest_documents
    GROUP BY lang
), legend AS (
    SELECT DISTINCT series, if(series < 6, lang, NULL) AS lang FROM ranked
)
SELECT floor(window_start_ms / 60000)::BIGINT * 60000 AS minute_ms, legend.series, legend.lang,
       sum(if(ranked.series = legend.series, doc_count, 0))::BIGINT AS n, n / nullif(sum(doc_count), 0) AS share
FROM latest_documents JOIN ranked USING (lang), legend
GROUP BY minute_ms, legend.series, legend.lang

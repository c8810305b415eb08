SELECT floor(arrival_ms / 60000)::BIGINT * 60000 AS minute_ms, count(*) AS records,
       count(*) FILTER (reason IS NULL) AS valid, count(*) FILTER (is_counted) AS counted,
       count(*) FILTER (is_counted AND lang_is_null) AS null_lang,
       count(*) FILTER (is_counted AND lang = 'en') AS english, sum(if(is_counted, len(words), 0))::BIGINT AS words
FROM (SELECT *, reason IS NULL AND lang IS NOT NULL AS is_counted FROM parsed_records)
GROUP BY ALL

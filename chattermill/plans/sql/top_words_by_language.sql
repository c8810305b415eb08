SELECT label_ms, lang,
       (row_number() OVER (PARTITION BY label_ms, lang ORDER BY count(*) DESC, word))::INTEGER AS position,
       word, count(*) AS n
FROM (SELECT *, pane_ms + unnest(range(0, 60000, 10000)) AS label_ms FROM status_words WHERE lang IS NOT NULL)
GROUP BY label_ms, lang, word
QUALIFY position <= 10

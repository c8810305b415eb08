SELECT label_ms,
       (row_number() OVER (PARTITION BY label_ms ORDER BY count(DISTINCT user_id) DESC, word))::INTEGER AS position,
       word, count(DISTINCT user_id) AS authors
FROM (SELECT *, pane_ms + unnest(range(0, 60000, 10000)) AS label_ms FROM status_words WHERE user_id IS NOT NULL)
GROUP BY label_ms, word
QUALIFY position <= 10

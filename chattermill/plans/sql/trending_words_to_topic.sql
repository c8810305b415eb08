SELECT end_ms - 10000 AS label_ms,
       format('{0} - ({0},[{1}])', strftime(epoch_ms(end_ms - 10000), '%a %b %d %H:%M:%S UTC %Y'),
              string_agg('(' || word || ',' || n || ')', ', ' ORDER BY n DESC, word)) AS message
FROM resumed_top_words
GROUP BY end_ms

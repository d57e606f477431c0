SELECT batch_end, (row_number() OVER (PARTITION BY batch_end ORDER BY n DESC, word))::INTEGER AS word_rank, word, n
FROM (SELECT batch_end, word, count(*) AS n FROM words WHERE origin = 'socket' GROUP BY ALL)
QUALIFY word_rank <= 10

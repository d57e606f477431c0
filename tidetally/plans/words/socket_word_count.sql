SELECT batch_end, word, count(*) AS n, 'completed-' || batch_end * 1000 || '.tsv' AS folder
FROM words WHERE origin = 'socket'
GROUP BY batch_end, word

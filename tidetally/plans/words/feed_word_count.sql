SELECT (sec // 60 + 1) * 60 AS batch_end, word, count(*) AS n
FROM words WHERE origin = 'feeds'
GROUP BY 1, 2

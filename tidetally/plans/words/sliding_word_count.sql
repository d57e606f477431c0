SELECT window_end, word, count(*) AS n
FROM (SELECT batch_end + unnest([0, 10, 20]) AS window_end, word FROM words WHERE origin = 'topics')
GROUP BY ALL

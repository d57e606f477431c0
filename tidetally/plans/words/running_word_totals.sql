SELECT topic, word, count(*) AS n, min(batch_end) AS first_batch_end, max(batch_end) AS last_batch_end
FROM words WHERE origin = 'topics'
GROUP BY ALL

WITH counts AS (
  SELECT batch_end, count(*) AS n, batch_end = min(batch_end) OVER (PARTITION BY word) AS is_new
  FROM words WHERE origin = 'socket' GROUP BY batch_end, word),
per_batch AS (
  SELECT batch_end, sum(n)::BIGINT AS n_words, count(*) AS n_distinct, count(*) FILTER (is_new) AS n_new
  FROM counts GROUP BY ALL)
SELECT *, (sum(n_new) OVER (ORDER BY batch_end))::BIGINT AS n_known FROM per_batch

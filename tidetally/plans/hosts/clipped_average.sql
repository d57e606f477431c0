WITH RECURSIVE passes AS (
  SELECT msg_key, 0 AS rounds, count(*) AS n, count(*) AS k, sum(reading) AS s,
         sum(reading::HUGEINT * reading) AS q, min(reading) AS low, max(reading) AS high
  FROM readings GROUP BY msg_key
  UNION ALL
  SELECT p.msg_key, p.rounds + 1, p.n, count(*), sum(reading), sum(reading::HUGEINT * reading), min(reading), max(reading)
  FROM passes p JOIN readings r ON r.msg_key = p.msg_key
  WHERE reading BETWEEN low AND high
    AND (k * reading::HUGEINT - s) * (k * reading::HUGEINT - s) <= 9 * (k * q - s * s)
  GROUP BY p.msg_key, p.rounds, p.n, p.k
  HAVING count(*) < p.k)
SELECT msg_key, n, k AS n_kept, rounds, s / k AS mean_value, low AS min_kept, high AS max_kept
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY msg_key)

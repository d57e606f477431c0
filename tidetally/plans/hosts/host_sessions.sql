WITH marked AS (
  SELECT host, msg_key, us, coalesce(us - lag(us) OVER (PARTITION BY host ORDER BY us) > 120000000, true) AS opens
  FROM keyed),
started AS (
  SELECT *, max(us) FILTER (opens) OVER (PARTITION BY host ORDER BY us) AS start_us FROM marked)
SELECT host, start_us, max(us) AS end_us, count(*) AS n, count(DISTINCT msg_key) AS n_keys
FROM started
GROUP BY ALL

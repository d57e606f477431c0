WITH hours AS (
  SELECT topic, sec // 3600 * 3600 AS hour_start, count(*) AS n, count(*) FILTER (delay IS NULL) AS n_no_clock,
         count(*) FILTER (delay < 0) AS n_ahead, list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
  FROM (SELECT *, us - epoch_us(sent_at) AS delay FROM messages)
  GROUP BY 1, 2)
SELECT topic, hour_start, n, n_no_clock, n_ahead,
       delays[(len(delays) * 50 + 99) // 100] AS p50_us, delays[(len(delays) * 99 + 99) // 100] AS p99_us, delays[-1] AS max_us
FROM hours

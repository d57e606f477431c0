WITH watched AS (
  SELECT topic, (sent_us // 2000000 + 1) * 2 AS batch_end,
         max(sent_us) OVER (ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_us
  FROM messages)
SELECT topic, limit_s, count(*) AS n, count(*) FILTER ((batch_end + limit_s) * 1000000 <= progress_us) AS n_late
FROM (SELECT *, unnest([0, 10, 60, 600]) AS limit_s FROM watched)
GROUP BY topic, limit_s

WITH
counts AS (SELECT sec // 2 AS batch_no, count(*) AS n FROM messages GROUP BY ALL),
capacities AS (
  SELECT load_pct, ceil(100 * sum(n) / (load_pct * (max(batch_no) - min(batch_no) + 1)))::BIGINT AS capacity
  FROM counts, (VALUES (25), (50), (80)) loads(load_pct) GROUP BY load_pct),
-- The backlog is the greatest excess of arrivals over capacity in any stretch that ends with the batch.
arrivals AS (SELECT *, sum(n) OVER (ORDER BY batch_no) AS arrived FROM counts),
backlogs AS (
  SELECT load_pct, capacity, batch_no, n,
         greatest(0, arrived - capacity * (batch_no + 1)
                     + max(capacity * batch_no - arrived + n) OVER (PARTITION BY load_pct ORDER BY batch_no)) AS backlog
  FROM arrivals, capacities)
SELECT load_pct, batch_no // 1800 * 3600 AS hour_start, capacity, sum(n)::BIGINT AS n,
       sum(least(n, backlog))::BIGINT AS n_delayed, max(backlog)::BIGINT AS max_backlog,
       max(2 * ceil(backlog / capacity))::BIGINT AS max_wait_s
FROM backlogs GROUP BY ALL

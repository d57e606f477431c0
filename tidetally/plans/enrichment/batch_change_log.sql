WITH arrived AS (
  SELECT as_of, host, reading, sent_us
  FROM readings JOIN (SELECT DISTINCT (sec // 3600 + 1) * 3600 AS as_of FROM readings) ON sec < as_of),
sent_windows AS (
  SELECT as_of, window_end, floor(avg(reading) + 0.5)::BIGINT AS avg_value
  FROM (SELECT as_of, reading, (sent_us // 10000000 + unnest([1, 2, 3])) * 10 AS window_end FROM arrived)
  GROUP BY ALL),
sent_batches AS (
  SELECT as_of, batch_end, string_agg('(' || host || ', Counts: ' || n || ') ', '' ORDER BY host) AS host_counts
  FROM (SELECT as_of, (sent_us // 2000000 + 1) * 2 AS batch_end, host, count(*) AS n FROM arrived GROUP BY ALL)
  GROUP BY ALL),
facts AS (
  SELECT batch_end, b.as_of, host_counts, coalesce(avg_value, 0) AS avg_value
  FROM sent_batches b ASOF LEFT JOIN sent_windows w ON b.as_of = w.as_of AND batch_end >= window_end),
changed AS (
  SELECT * FROM facts WINDOW in_order AS (PARTITION BY batch_end ORDER BY as_of)
  QUALIFY host_counts IS DISTINCT FROM lag(host_counts) OVER in_order OR avg_value <> lag(avg_value) OVER in_order)
SELECT batch_end, row_number() OVER (PARTITION BY batch_end ORDER BY as_of)::INTEGER AS version_no,
       as_of, host_counts, avg_value
FROM changed

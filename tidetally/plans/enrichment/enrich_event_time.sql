WITH in_time AS (
  SELECT topic, partition_no, msg_offset, host, reading, sent_us, (sent_us // 2000000 + 1) * 2 AS batch_end
  FROM readings WHERE us - sent_us <= 60000000),
sent_windows AS (
  SELECT window_end, floor(avg(reading) + 0.5)::BIGINT AS avg_value
  FROM (SELECT reading, (sent_us // 10000000 + unnest([1, 2, 3])) * 10 AS window_end FROM in_time)
  GROUP BY ALL)
SELECT topic, partition_no, msg_offset, batch_end,
       count(*) OVER (PARTITION BY batch_end, host) AS host_rows, coalesce(avg_value, 0) AS avg_value
FROM in_time ASOF LEFT JOIN sent_windows ON batch_end >= window_end

WITH own AS (
  SELECT msg_key, window_end, floor(avg(reading) + 0.5)::BIGINT AS mean FROM windowed_readings GROUP BY ALL)
SELECT topic, partition_no, msg_offset, reading, window_end,
       coalesce(mean, 0) AS avg_value, reading - coalesce(mean, 0) AS deviation
FROM readings r ASOF LEFT JOIN own ON r.msg_key = own.msg_key AND batch_end >= window_end

WITH summed AS (
  SELECT *, count(*) OVER prior AS k, sum(reading) OVER prior AS s, sum(reading::HUGEINT * reading) OVER prior AS q
  FROM (SELECT DISTINCT topic, partition_no, msg_offset, us, msg_key, reading FROM readings)
  WINDOW prior AS (
    PARTITION BY msg_key ORDER BY us, topic, partition_no, msg_offset ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT topic, partition_no, msg_offset, msg_key, reading, s / 20 AS prior_mean, sqrt(20 * q - s * s) / 20 AS prior_sd
FROM summed
WHERE k = 20 AND (20 * reading::HUGEINT - s) * (20 * reading::HUGEINT - s) > 16 * (20 * q - s * s)

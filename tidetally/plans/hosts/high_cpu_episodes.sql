WITH marked AS (
  SELECT *, count(*) FILTER (reading < 80) OVER (PARTITION BY msg_key ORDER BY us, topic, partition_no, msg_offset) AS run
  FROM (SELECT DISTINCT topic, partition_no, msg_offset, us, msg_key, reading FROM readings WHERE ends_with(msg_key, ' cpu')))
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY run) AS episode_no,
       min(us) AS start_us, max(us) AS end_us, count(*) AS n, max(reading) AS peak
FROM marked WHERE reading >= 80
GROUP BY msg_key, run
HAVING count(*) >= 3

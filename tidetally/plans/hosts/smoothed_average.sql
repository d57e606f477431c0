WITH RECURSIVE minutes AS (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY minute_start) AS place
  FROM (SELECT msg_key, sec // 60 * 60 AS minute_start, avg(reading) AS mean_value FROM readings GROUP BY ALL)),
carried AS (
  SELECT *, mean_value AS smoothed FROM minutes WHERE place = 1
  UNION ALL
  SELECT m.*, 0.25 * m.mean_value + 0.75 * c.smoothed
  FROM carried c JOIN minutes m ON m.msg_key = c.msg_key AND m.place = c.place + 1)
SELECT msg_key, minute_start, mean_value, smoothed FROM carried

WITH errors AS (
  SELECT line_id, split_part(line, ' ', 2) AS host, epoch_us(ts) AS at_us
  FROM socket_lines WHERE starts_with(line, 'ERROR ') AND split_part(line, ' ', 2) <> '')
SELECT line_id, e.host, count(reading) AS n, min(reading) AS min_value, max(reading) AS max_value
FROM errors e LEFT JOIN readings r ON r.host = e.host AND us BETWEEN at_us - 30000000 AND at_us + 30000000
GROUP BY ALL

WITH named AS (
  SELECT DISTINCT line_id, at_us, host
  FROM (SELECT line_id, epoch_us(ts) AS at_us, unnest(string_split(line, ' ')) AS host FROM socket_lines)
  WHERE host <> '' AND host IN (SELECT host FROM readings)),
last_of_instant AS (
  SELECT host, us, msg_key, reading FROM readings
  QUALIFY row_number() OVER (PARTITION BY host, us ORDER BY topic DESC, partition_no DESC, msg_offset DESC) = 1)
SELECT line_id, n.host, msg_key, reading, at_us - us AS age_us
FROM named n ASOF LEFT JOIN last_of_instant r ON n.host = r.host AND at_us >= us

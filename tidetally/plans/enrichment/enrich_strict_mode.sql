WITH offenders AS (
  SELECT topic, (sec // 2 + 1) * 2 AS failed_batch_end, partition_no AS bad_partition_no, msg_offset AS bad_offset
  FROM messages ANTI JOIN readings USING (topic, partition_no, msg_offset)
  QUALIFY row_number() OVER (PARTITION BY topic ORDER BY ts, partition_no, msg_offset) = 1)
SELECT topic, failed_batch_end IS NOT NULL AS failed,
       count(*) FILTER (failed_batch_end IS NULL OR (sec // 2 + 1) * 2 < failed_batch_end) AS published,
       failed_batch_end, bad_partition_no, bad_offset
FROM messages LEFT JOIN offenders USING (topic)
GROUP BY topic, failed_batch_end, bad_partition_no, bad_offset

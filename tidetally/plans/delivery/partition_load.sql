WITH counted AS (
  SELECT topic, sec // 60 * 60 AS minute_start, partition_no,
         coalesce(strlen(msg_key), 0) + coalesce(strlen(msg_value), 0) AS size,
         count(*) OVER (PARTITION BY topic, sec // 60, partition_no) AS in_partition,
         count(*) OVER (PARTITION BY topic, sec // 2) AS in_batch
  FROM messages)
SELECT topic, minute_start, count(*) AS n, sum(size)::BIGINT AS n_bytes, count(DISTINCT partition_no) AS n_partitions,
       first(partition_no ORDER BY in_partition DESC, partition_no) AS top_partition_no,
       max(in_partition) / count(*) AS top_share, max(in_batch) AS peak_batch_rows
FROM counted
GROUP BY topic, minute_start

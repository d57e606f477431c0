WITH records AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY us, msg_offset) AS place,
         count(*) OVER (PARTITION BY topic, partition_no) AS size
  FROM (SELECT DISTINCT topic, partition_no, msg_offset, us, sec FROM messages)),
in_rounds AS (
  SELECT *, (place - 1) // read_limit + 1 AS round_no, place % read_limit = 0 AND place < size AS is_cut
  FROM records, (SELECT (max(size) + 3) // 4 AS read_limit FROM records)),
rounds AS (
  SELECT round_no, coalesce(min(sec) FILTER (is_cut), (SELECT max(sec) FROM records)) AS progress
  FROM in_rounds GROUP BY round_no)
SELECT batch_end, min(round_no)::INTEGER AS round_no, n AS published, avg_value
FROM batches LEFT JOIN rounds ON progress >= batch_end
GROUP BY batch_end, n, avg_value

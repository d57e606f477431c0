WITH records AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY ts, msg_offset) AS place,
         count(*) OVER (PARTITION BY topic, partition_no) AS size
  FROM (SELECT DISTINCT topic, partition_no, msg_offset, ts, epoch_us(ts) // 1000000 AS sec FROM text_messages)),
in_rounds AS (
  SELECT *, (place - 1) // read_limit + 1 AS round_no, place % read_limit = 0 AND place < size AS is_cut
  FROM records, (SELECT (max(size) + 2) // 3 AS read_limit FROM records)),
rounds AS (
  SELECT round_no, coalesce(min(sec) FILTER (is_cut), (SELECT max(sec) FROM records)) AS progress
  FROM in_rounds GROUP BY round_no),
counts AS (SELECT batch_end, word, count(*) AS n FROM words WHERE origin = 'topics' GROUP BY ALL)
SELECT batch_end, word, n, 'counts-' || batch_end * 1000 AS folder, min(round_no)::INTEGER AS round_no
FROM counts LEFT JOIN rounds ON progress >= batch_end
GROUP BY batch_end, word, n

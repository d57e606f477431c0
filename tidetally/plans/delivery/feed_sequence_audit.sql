WITH numbered AS (
  SELECT DISTINCT topic, partition_no, msg_offset, ts,
         CASE WHEN regexp_full_match(msg_value, 'Message: [1-9][0-9]{0,17}') THEN msg_value[10:]::BIGINT END AS number
  FROM feed_messages),
starts AS (
  SELECT topic, ts, row_number() OVER (PARTITION BY topic ORDER BY ts) AS run_no
  FROM (SELECT DISTINCT topic, ts FROM numbered WHERE number = 1))
SELECT r.topic, coalesce(run_no, 0) AS run_no, count(*) AS n_records, count(*) - count(number) AS n_malformed,
       coalesce(max(number), 0) AS highest, coalesce(max(number), 0) - count(DISTINCT number) AS n_missing,
       count(number) - count(DISTINCT number) AS n_repeated
FROM numbered r ASOF LEFT JOIN starts s ON r.topic = s.topic AND r.ts >= s.ts
GROUP BY 1, 2

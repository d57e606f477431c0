WITH jobs AS (SELECT list(DISTINCT job_name) AS names FROM consumer_commits),
per_job AS (
  SELECT DISTINCT unnest((SELECT names FROM jobs)) AS job_name, topic, partition_no, msg_offset, us FROM messages)
SELECT job_name, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS n_unread,
       min(us) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_us
FROM per_job LEFT JOIN saved_positions USING (job_name, topic, partition_no)
GROUP BY job_name, topic, partition_no, next_offset

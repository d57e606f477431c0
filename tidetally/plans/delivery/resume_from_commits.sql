SELECT batch_end, host, count(*) AS n
FROM keyed JOIN saved_positions USING (topic, partition_no)
WHERE job_name = 'enrich' AND msg_offset >= next_offset
GROUP BY ALL

SELECT topic, partition_no, msg_offset,
       first(partition_no) OVER copies AS first_partition_no,
       first(msg_offset) OVER copies AS first_offset,
       us - first(us) OVER copies AS after_us
FROM (SELECT DISTINCT * FROM messages WHERE sent_at IS NOT NULL)
WINDOW copies AS (PARTITION BY topic, sent_at, msg_key, msg_value ORDER BY us, partition_no, msg_offset)
QUALIFY row_number() OVER copies > 1

SELECT topic, partition_no, lag(msg_offset) OVER in_order + 1 AS gap_from, msg_offset - 1 AS gap_to,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS n_missing, lag(us) OVER in_order AS before_us, us AS after_us
FROM (SELECT DISTINCT topic, partition_no, msg_offset, us FROM messages)
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY n_missing > 0

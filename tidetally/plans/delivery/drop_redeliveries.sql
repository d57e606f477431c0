SELECT DISTINCT topic, partition_no, msg_offset, us AS ts_us, msg_key, msg_value FROM messages

SELECT msg_key, reading, us AS ts_us, topic, partition_no, msg_offset
FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM keyed WHERE msg_value IS NULL)
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY us DESC, topic DESC, partition_no DESC, msg_offset DESC) = 1
  AND reading IS NOT NULL

WITH judged AS (
  SELECT *, CASE
    WHEN msg_key IS NULL THEN 'null_key'
    WHEN regexp_full_match(msg_key, ' +') THEN 'blank_key'
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN NOT regexp_full_match(msg_value, '[+-]?[0-9]+') THEN 'not_integer'
    WHEN try_cast(msg_value AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
  FROM host_messages)
SELECT topic, partition_no, msg_offset,
       CASE WHEN reason IS NULL THEN split_part(msg_key, ' ', 1) END AS host,
       CASE WHEN reason IS NULL THEN split_part(msg_key, ' ', 2) END AS metric,
       CASE WHEN reason IS NULL THEN try_cast(msg_value AS INTEGER) END AS reading,
       reason
FROM judged

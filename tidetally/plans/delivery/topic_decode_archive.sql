SELECT DISTINCT topic, partition_no, msg_offset, epoch_us(ts) AS ts_us,
       DATE '1970-01-01' + (epoch_us(ts) // 86400000000)::INTEGER AS utc_day,
       k.decoded AS key_text, v.decoded AS value_text,
       encode(k.decoded) IS DISTINCT FROM msg_key OR encode(v.decoded) IS DISTINCT FROM msg_value AS damaged
FROM text_messages
LEFT JOIN decoded_bytes k ON k.raw = msg_key
LEFT JOIN decoded_bytes v ON v.raw = msg_value

SELECT topic, partition_no, msg_offset, 'SP' AS out_key,
       'Message: (' || msg_key || ',' || msg_value || '), Average Value: ' || avg_value
         || ', Host Counts: ' || summary AS out_value
FROM readings JOIN batches USING (batch_end)

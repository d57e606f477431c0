SELECT topic, partition_no, msg_offset, host, reading, DATE '1970-01-01' + (sec // 86400)::INTEGER AS utc_day,
       batch_end, h.n AS host_rows, n_hosts AS batch_hosts, avg_value
FROM readings JOIN host_totals h USING (batch_end, host) JOIN batches USING (batch_end)

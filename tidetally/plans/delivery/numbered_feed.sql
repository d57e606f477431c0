SELECT seq_no, NULL::VARCHAR AS msg_key, 'Message: ' || seq_no AS msg_value, 100 * (seq_no - 1) AS due_ms
FROM (SELECT row_number() OVER () AS seq_no FROM feed_messages)

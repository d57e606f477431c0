SELECT NULL::VARCHAR AS msg_key, line AS msg_value, strlen(line) AS n_bytes, 0 AS n_headers FROM socket_lines

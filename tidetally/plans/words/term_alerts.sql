SELECT (epoch_us(ts) // 10000000 + 1) * 10 AS batch_end, term_id, count(*) AS n_lines,
       first(line_id ORDER BY ts, line_id) AS first_line_id
FROM socket_lines JOIN watch_terms ON term <> '' AND contains(line, term)
GROUP BY 1, 2

SELECT term_id, term, count(line) AS n_lines, count(DISTINCT file_id) AS n_files
FROM watch_terms LEFT JOIN file_lines ON contains(line, term)
GROUP BY ALL

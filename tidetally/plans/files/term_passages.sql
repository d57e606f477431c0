SELECT term_id, file_id, greatest(min(line_no) - 2, 1) AS first_line,
       least(max(line_no) + 2, max(n_lines)) AS last_line, count(*) AS n_matches
FROM (
  SELECT *, max(opening) OVER (PARTITION BY term_id, file_id ORDER BY line_no) AS passage
  FROM (
    SELECT term_id, file_id, line_no,
           CASE WHEN line_no - lag(line_no) OVER (PARTITION BY term_id, file_id ORDER BY line_no) <= 5
                THEN NULL ELSE line_no END AS opening
    FROM file_lines JOIN watch_terms ON contains(line, term)))
JOIN (SELECT file_id, count(*) AS n_lines FROM file_lines GROUP BY ALL) USING (file_id)
GROUP BY term_id, file_id, passage

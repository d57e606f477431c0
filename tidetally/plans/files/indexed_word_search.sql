SELECT term_id, file_id, line_no
FROM file_lines JOIN watch_terms ON term <> '' AND list_contains(string_split(line, ' '), term)

SELECT needle, file_id, line_no, line
FROM file_lines JOIN (VALUES ('a'), ('b')) AS literals(needle) ON contains(line, needle)

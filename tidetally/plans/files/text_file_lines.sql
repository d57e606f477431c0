SELECT file_id, line_no, file_path, line FROM file_lines

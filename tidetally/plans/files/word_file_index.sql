SELECT word, file_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_id, line_no, unnest(string_split(line, ' ')) AS word FROM file_lines)
WHERE word <> ''
GROUP BY ALL

WITH RECURSIVE hosts AS (SELECT DISTINCT host FROM keyed WHERE host <> ''),
named AS (
  SELECT DISTINCT file_id, line_no, host
  FROM (SELECT file_id, line_no, unnest(string_split(line, ' ')) AS host FROM file_lines) JOIN hosts USING (host)),
links AS (
  SELECT DISTINCT x.host AS a, y.host AS b FROM named x JOIN named y USING (file_id, line_no) WHERE x.host <> y.host),
reachable AS (
  SELECT host, host AS other FROM hosts
  UNION
  SELECT host, b FROM reachable JOIN links ON other = a)
SELECT host, min(other) AS group_host, count(*) AS group_size FROM reachable GROUP BY host

SELECT minute_start, (row_number() OVER (PARTITION BY minute_start ORDER BY n DESC, host))::INTEGER AS host_rank,
       host, n, n / sum(n) OVER (PARTITION BY minute_start) AS share
FROM (SELECT sec // 60 * 60 AS minute_start, host, count(*) AS n FROM keyed GROUP BY ALL)
QUALIFY host_rank <= 3

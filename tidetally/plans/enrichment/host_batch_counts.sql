SELECT batch_end, host, count(*) AS n FROM keyed GROUP BY ALL

SELECT window_end,
       count(*) FILTER (sec < window_end) AS first_n,
       floor(avg(reading) FILTER (sec < window_end) + 0.5)::BIGINT AS first_avg,
       count(*) AS final_n,
       floor(avg(reading) + 0.5)::BIGINT AS final_avg
FROM (SELECT sec, reading, (sent_us // 10000000 + unnest([1, 2, 3])) * 10 AS window_end FROM readings)
GROUP BY window_end
HAVING first_n <> final_n

SELECT msg_key, window_end, count(*) AS n, min(reading) AS min_value, max(reading) AS max_value,
       floor(avg(reading) + 0.5)::BIGINT AS avg_value
FROM windowed_readings
GROUP BY ALL

SELECT host, us AS last_seen_us, lead(us) OVER (PARTITION BY host ORDER BY us) AS back_us
FROM (SELECT DISTINCT host, us FROM keyed)
QUALIFY coalesce(back_us, max(us) OVER ()) - us > 300000000

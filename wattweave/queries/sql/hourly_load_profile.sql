-- uses: fill_meter_gaps
SELECT site_id, isodow(clock) >= 6 AS is_weekend, hour(clock)::INTEGER AS local_hour, count(*) AS n_minutes,
       list(watt ORDER BY watt)[(count(*) + 9) // 10] AS p10_w,
       list(watt ORDER BY watt)[(count(*) + 1) // 2] AS median_w,
       list(watt ORDER BY watt)[(count(*) * 9 + 9) // 10] AS p90_w
FROM (SELECT *, timezone('Europe/Berlin', minute_ts) AS clock FROM fill_meter_gaps)
WHERE watt IS NOT NULL
GROUP BY 1, 2, 3

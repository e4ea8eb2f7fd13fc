-- uses: meter_points, meter_net_power
SELECT site_id, count(*) AS n_minutes, avg(error_w) AS mean_error_w,
       list(error_w ORDER BY error_w)[(count(*) + 1) // 2] AS median_error_w,
       list(error_w ORDER BY error_w)[(count(*) * 95 + 99) // 100] AS p95_error_w,
       max(error_w) AS max_error_w
FROM (
    SELECT site_id, minute_ts, abs(avg(watt) - avg(net_w)) AS error_w
    FROM meter_points JOIN meter_net_power USING (site_id, ts)
    GROUP BY ALL
)
WHERE error_w IS NOT NULL
GROUP BY site_id

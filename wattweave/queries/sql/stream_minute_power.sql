-- uses: meter_points
SELECT site_id, minute_ts, count(*) AS n_points, avg(watt) AS mean_w,
       arg_max(kwh_total_in, ts) AS kwh_total_in, arg_max(kwh_total_out, ts) AS kwh_total_out
FROM meter_points
GROUP BY ALL

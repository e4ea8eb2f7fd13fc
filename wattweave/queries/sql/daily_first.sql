-- uses: meter_points
SELECT site_id, local_day, arg_min(kwh_total_in, ts) AS kwh_total_in, arg_min(kwh_total_out, ts) AS kwh_total_out
FROM meter_points
GROUP BY ALL

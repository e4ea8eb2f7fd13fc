-- uses: meter_points
SELECT site_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_ts, count(*) AS n_points,
       avg(watt) AS mean_w, min(watt) AS min_w, max(watt) AS max_w,
       arg_max(kwh_total_in, ts) AS kwh_total_in, arg_max(kwh_total_out, ts) AS kwh_total_out
FROM meter_points
GROUP BY ALL

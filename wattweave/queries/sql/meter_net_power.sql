-- uses: meter_points
SELECT site_id, ts, interval_s,
       rate_in * 1000 * 3600 AS import_w,
       rate_out * 1000 * 3600 AS export_w,
       (rate_in - rate_out) * 1000 * 3600 AS net_w
FROM (
    SELECT site_id, ts,
           epoch(ts) - epoch(lag(ts) OVER w) AS interval_s,
           (kwh_total_in - lag(kwh_total_in) OVER w) / interval_s AS rate_in,
           (kwh_total_out - lag(kwh_total_out) OVER w) / interval_s AS rate_out
    FROM meter_points
    WINDOW w AS (PARTITION BY site_id ORDER BY ts)
)

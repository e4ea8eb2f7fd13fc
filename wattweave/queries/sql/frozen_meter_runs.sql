-- uses: meter_points
SELECT site_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points, watt
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts)
              - row_number() OVER (PARTITION BY site_id, watt, kwh_total_in, kwh_total_out ORDER BY ts) AS run_no
    FROM meter_points
    WHERE watt IS NOT NULL AND kwh_total_in IS NOT NULL
)
GROUP BY site_id, watt, kwh_total_in, kwh_total_out, run_no
HAVING watt <> 0 AND count(*) >= 3 AND epoch(max(ts)) - epoch(min(ts)) >= 1800

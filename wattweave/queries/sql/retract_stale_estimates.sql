-- uses: meter_points
SELECT site_id, e.ts, e.watt AS estimated_w, count(*) AS n_real, avg(r.watt) AS measured_w
FROM meter_points e JOIN meter_points r USING (site_id, minute_ts)
WHERE e.ts = minute_ts AND e.watt IS NOT NULL AND e.kwh_total_in IS NULL AND e.kwh_total_out IS NULL
  AND r.kwh_total_in IS NOT NULL
GROUP BY ALL

-- uses: meter_points
SELECT site_id, ts, timezone('UTC', ts)::DATE AS utc_day, watt, kwh_total_in, kwh_total_out, seq AS last_seq
FROM meter_points

-- uses: fill_meter_gaps
SELECT site_id, minute_ts, watt, estimated
FROM fill_meter_gaps
WHERE kwh_total_in IS NULL

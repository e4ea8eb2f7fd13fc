-- uses: fill_meter_gaps
SELECT site_id, minute_ts, watt
FROM fill_meter_gaps
WHERE estimated

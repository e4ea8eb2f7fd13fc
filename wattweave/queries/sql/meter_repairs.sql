-- The rows that the meter repair writes back.
WITH last_day AS (SELECT * FROM meter_readings WHERE ts > TIMESTAMPTZ '2024-10-29 12:00:00+00')
SELECT (SELECT max(seq) + 1 FROM meter_readings) AS seq, site_id, minute_ts AS ts, watt, kwh_total_in, kwh_total_out
FROM (WITH meter_readings AS (FROM last_day) SELECT * FROM ({fill_meter_gaps}))
WHERE kwh_total_in IS NULL AND coalesce(watt, kwh_total_out) IS NOT NULL

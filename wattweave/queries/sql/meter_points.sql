-- Meter writes merged into points: per field, the newest non-null value.
SELECT site_id, ts, max(seq) AS seq,
       arg_max(watt, seq) AS watt,
       arg_max(kwh_total_in, seq) AS kwh_total_in,
       arg_max(kwh_total_out, seq) AS kwh_total_out,
       to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_ts,
       timezone('Europe/Berlin', ts)::DATE AS local_day
FROM meter_readings
GROUP BY site_id, ts

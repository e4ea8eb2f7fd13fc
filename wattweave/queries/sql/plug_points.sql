-- Plug writes merged into points: per field, the newest non-null value.
SELECT site_id, room, ts, max(seq) AS seq,
       arg_max(watt_now, seq) AS watt_now,
       arg_max(watt_last, seq) AS watt_last,
       arg_max(kwh_total, seq) AS kwh_total,
       to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_ts,
       timezone('Europe/Berlin', ts)::DATE AS local_day
FROM plug_readings
GROUP BY site_id, room, ts

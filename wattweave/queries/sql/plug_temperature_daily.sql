-- uses: plug_messages
SELECT device, timezone('Europe/Berlin', ts)::DATE AS local_day,
       count(*) AS n_messages, count(*) - count(temperature_c) AS n_missing, max(temperature_c) AS max_c,
       first(ts ORDER BY temperature_c DESC, ts, seq DESC) FILTER (temperature_c IS NOT NULL) AS max_ts,
       first(watt_now ORDER BY temperature_c DESC, ts, seq DESC) FILTER (temperature_c IS NOT NULL) AS watt_at_max
FROM plug_messages
GROUP BY ALL

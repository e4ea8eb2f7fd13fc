-- uses: meter_points
SELECT site_id, strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%SZ') AS utc_text,
       strftime(timezone('Europe/Berlin', ts), '%Y-%m-%d %H:%M:%S') AS local_text,
       row_number() OVER (PARTITION BY site_id ORDER BY ts) AS row_no, watt, kwh_total_in, kwh_total_out
FROM meter_points
WHERE ts > TIMESTAMPTZ '2024-10-26 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-29 00:00:00+00'

-- uses: plug_points
SELECT site_id, ts, watt_now, watt_last, kwh_total
FROM plug_points
WHERE room = 'balcony' AND ts > TIMESTAMPTZ '2024-09-30 12:00:00+00'

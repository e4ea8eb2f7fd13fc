-- uses: plug_points
SELECT site_id, room, ts, watt_now, watt_last, kwh_total, seq AS last_seq
FROM plug_points

-- uses: plug_messages
SELECT seq, device, site_id, room, ts, watt_now, watts[2] AS watt_last, kwh_total
FROM plug_messages

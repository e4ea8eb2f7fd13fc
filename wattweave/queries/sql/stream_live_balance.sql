-- uses: meter_points, plug_points
SELECT site_id, minute_ts, meter_w, pv_w, greatest(meter_w + pv_w, 0) AS load_w, least(load_w, pv_w) AS saving_w
FROM (SELECT site_id, minute_ts, avg(watt) AS meter_w FROM meter_points GROUP BY ALL)
JOIN (SELECT site_id, minute_ts, avg(watt_last) AS pv_w FROM plug_points WHERE room = 'balcony' GROUP BY ALL)
    USING (site_id, minute_ts)
WHERE meter_w IS NOT NULL AND pv_w IS NOT NULL

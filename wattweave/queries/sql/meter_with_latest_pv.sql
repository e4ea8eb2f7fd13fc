-- uses: meter_points, plug_points
SELECT m.site_id, m.ts, m.watt AS meter_w,
       if(epoch(m.ts) - epoch(p.ts) <= 300, p.ts, NULL) AS pv_ts,
       if(pv_ts IS NULL, NULL, p.watt_now) AS pv_w,
       if(meter_w + pv_w < 0, 0, meter_w + pv_w) AS load_w
FROM (SELECT * FROM meter_points WHERE watt IS NOT NULL) m
ASOF LEFT JOIN (SELECT * FROM plug_points WHERE room = 'balcony' AND watt_now IS NOT NULL) p
  ON m.site_id = p.site_id AND m.ts >= p.ts

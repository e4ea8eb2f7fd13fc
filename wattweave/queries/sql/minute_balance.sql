-- uses: fill_meter_gaps, fill_plug_gaps
SELECT site_id, minute_ts, watt AS meter_w, watt_last AS pv_w,
       if(meter_w + pv_w < 0, 0, meter_w + pv_w) AS load_w,
       if(meter_w < 0, 0, meter_w) AS import_w,
       least(load_w, pv_w) AS saving_w,
       saving_w / 60 / 1000 AS kwh_saved
FROM fill_meter_gaps
FULL JOIN (SELECT * FROM fill_plug_gaps WHERE room = 'balcony') USING (site_id, minute_ts)

-- uses: meter_points, plug_points
SELECT 'meter' AS measurement, site_id, NULL::VARCHAR AS room, ts, field_name, field_value
FROM meter_points UNPIVOT (field_value FOR field_name IN (watt, kwh_total_in, kwh_total_out))
UNION ALL
SELECT 'plug', site_id, room, ts, field_name, field_value
FROM plug_points UNPIVOT (field_value FOR field_name IN (watt_now, watt_last, kwh_total))

-- uses: tagged_fields
WITH uploads AS (
    SELECT seq + 1000000000000000 AS seq, measurement, site_id, room, ts, true AS is_upload,
           if(field_name = 'watt', field_value, NULL) AS watt,
           if(field_name = 'kwh_total_in', field_value, NULL) AS kwh_total_in,
           if(field_name = 'kwh_total_out', field_value, NULL) AS kwh_total_out,
           if(field_name = 'watt_now', field_value, NULL) AS watt_now,
           if(field_name = 'watt_last', field_value, NULL) AS watt_last,
           if(field_name = 'kwh_total', field_value, NULL) AS kwh_total
    FROM tagged_fields
), kept AS (
    SELECT * FROM (
        SELECT 'meter' AS measurement, * FROM meter_readings
        UNION ALL BY NAME SELECT 'plug' AS measurement, * FROM plug_readings
        UNION ALL BY NAME FROM uploads WHERE measurement = 'meter' AND coalesce(watt, kwh_total_in, kwh_total_out) IS NOT NULL
        UNION ALL BY NAME FROM uploads WHERE measurement = 'plug' AND coalesce(watt_now, watt_last, kwh_total) IS NOT NULL
    )
    WHERE ts > TIMESTAMPTZ '2024-09-26 00:00:00+00' AND ts < TIMESTAMPTZ '2024-10-29 00:00:00+00'
      AND (measurement = 'meter' OR room = 'balcony')
), counts AS (
    SELECT site_id, timezone('Europe/Berlin', ts)::DATE AS local_day, count(DISTINCT (measurement, ts)) AS n_uploaded
    FROM kept WHERE is_upload GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_uploaded, 0) AS n_uploaded) FROM (
    WITH meter_readings AS (SELECT seq, site_id, ts, watt, kwh_total_in, kwh_total_out FROM kept WHERE measurement = 'meter'),
         plug_readings AS (SELECT seq, site_id, room, ts, watt_now, watt_last, kwh_total FROM kept WHERE measurement = 'plug')
    SELECT * FROM ({daily_report})
) LEFT JOIN counts USING (site_id, local_day)

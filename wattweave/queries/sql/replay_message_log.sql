-- uses: ingest_telemetry_stream, meter_points, plug_points
WITH versions AS (
    SELECT 'meter' AS measurement, 0 AS version, * FROM meter_points
    UNION ALL BY NAME SELECT 'plug' AS measurement, 0 AS version, * FROM plug_points
    UNION ALL BY NAME SELECT 1 AS version, * FROM ingest_telemetry_stream
), merged AS (
    SELECT measurement, site_id, room, ts, arg_max(COLUMNS('^(watt|kwh)'), version),
           any_value([watt, kwh_total_in, kwh_total_out, watt_now, watt_last, kwh_total]) FILTER (version = 0) AS old
    FROM versions
    GROUP BY measurement, site_id, room, ts
    HAVING max(version) = 1
)
SELECT * EXCLUDE (old),
       CASE WHEN old IS NULL THEN 'inserted'
            WHEN old IS DISTINCT FROM [watt, kwh_total_in, kwh_total_out, watt_now, watt_last, kwh_total] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged

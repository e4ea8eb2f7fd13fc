-- uses: meter_points
SELECT site_id, ts, watt
FROM meter_points
WHERE watt IS NOT NULL
WINDOW half_hour AS (PARTITION BY site_id, floor(epoch(ts) / 1800))
QUALIFY 1 IN (
    row_number() OVER (half_hour ORDER BY ts), row_number() OVER (half_hour ORDER BY ts DESC),
    row_number() OVER (half_hour ORDER BY watt, ts), row_number() OVER (half_hour ORDER BY watt DESC, ts)
)

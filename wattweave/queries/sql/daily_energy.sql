-- uses: meter_points, plug_points
WITH meter AS (
    SELECT site_id, local_day, arg_min(kwh_total_in, ts) AS imported, arg_min(kwh_total_out, ts) AS exported
    FROM meter_points
    GROUP BY ALL
), solar AS (
    SELECT site_id, local_day, arg_min(kwh_total, ts) AS produced
    FROM plug_points
    WHERE room = 'balcony'
    GROUP BY ALL
), spans AS (
    SELECT site_id, min(local_day) AS first_day, max(local_day) AS last_day FROM meter GROUP BY ALL
    UNION ALL
    SELECT site_id, min(local_day), max(local_day) FROM solar GROUP BY ALL
), calendar AS (
    SELECT DISTINCT site_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS local_day
    FROM spans
)
SELECT c.site_id, c.local_day,
       round_even((m2.imported - m1.imported) * 1000, 0) / 1000 AS kwh_in,
       round_even((m2.exported - m1.exported) * 1000, 0) / 1000 AS kwh_out,
       round_even((s2.produced - s1.produced) * 1000, 0) / 1000 AS kwh_pv
FROM calendar c
LEFT JOIN meter m1 ON m1.site_id = c.site_id AND m1.local_day = c.local_day
LEFT JOIN meter m2 ON m2.site_id = c.site_id AND m2.local_day = c.local_day + 1
LEFT JOIN solar s1 ON s1.site_id = c.site_id AND s1.local_day = c.local_day
LEFT JOIN solar s2 ON s2.site_id = c.site_id AND s2.local_day = c.local_day + 1

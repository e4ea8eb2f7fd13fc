-- uses: meter_points
WITH days AS (
    SELECT site_id, local_day, arg_min(kwh_total_in, ts) AS opening, arg_max(kwh_total_in, ts) AS latest
    FROM meter_points
    WHERE kwh_total_in IS NOT NULL
    GROUP BY ALL
)
SELECT d.site_id, d.local_day, d.opening AS kwh_opening, coalesce(n.opening, d.latest) - d.opening AS kwh_in,
       n.opening IS NOT NULL AS is_closed
FROM days d LEFT JOIN days n ON n.site_id = d.site_id AND n.local_day = d.local_day + 1

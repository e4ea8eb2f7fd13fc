-- uses: meter_points
SELECT *,
       quantile_disc(base_w, 0.5) OVER (
           PARTITION BY site_id ORDER BY local_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) AS usual_w,
       base_w - usual_w AS change_w
FROM (
    SELECT site_id, local_day, count(*) AS n_points, list(watt ORDER BY watt)[(count(*) + 1) // 2] AS base_w
    FROM meter_points
    WHERE watt IS NOT NULL AND hour(timezone('Europe/Berlin', ts)) BETWEEN 1 AND 4
    GROUP BY site_id, local_day
)

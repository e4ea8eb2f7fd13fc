-- uses: plug_points
WITH marked AS (
    SELECT *, coalesce(lag(watt_last) OVER w > 10 AND epoch(ts) - epoch(lag(ts) OVER w) <= 600, false) AS goes_on
    FROM plug_points
    WHERE room IS DISTINCT FROM 'balcony' AND watt_last IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, room ORDER BY ts)
)
SELECT site_id, room, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points, max(watt_last) AS peak_w,
       avg(watt_last) AS mean_w, arg_max(kwh_total, ts) - arg_min(kwh_total, ts) AS kwh_used
FROM (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY site_id, room ORDER BY ts) AS run_no
    FROM marked
    WHERE watt_last > 10
)
GROUP BY site_id, room, run_no

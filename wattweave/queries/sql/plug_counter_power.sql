-- The mean adds its values in time order, which decides rounding ties.
-- uses: plug_points
SELECT *, round_even(list_avg(list(counter_w) OVER nine) * 1000, 0) / 1000 AS smoothed_w
FROM (
    SELECT site_id, room, ts,
           (kwh_total - lag(kwh_total) OVER w) / (epoch(ts) - epoch(lag(ts) OVER w)) * 1000 * 3600 AS counter_w
    FROM plug_points
    WINDOW w AS (PARTITION BY site_id, room ORDER BY ts)
)
WINDOW nine AS (PARTITION BY site_id, room ORDER BY ts ROWS 8 PRECEDING)

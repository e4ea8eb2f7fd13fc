-- uses: meter_points
SELECT *,
       (SELECT count(watt) FROM meter_points p WHERE p.site_id = o.site_id AND p.ts > o.start_ts AND p.ts < o.end_ts)
           AS n_filled
FROM (
    SELECT site_id, lag(ts) OVER w AS start_ts, ts AS end_ts, (epoch(ts) - epoch(start_ts))::BIGINT AS duration_s,
           kwh_total_in - lag(kwh_total_in) OVER w AS kwh_in
    FROM meter_points
    WHERE kwh_total_in IS NOT NULL
    WINDOW w AS (PARTITION BY site_id ORDER BY ts)
    QUALIFY duration_s > 900
) o

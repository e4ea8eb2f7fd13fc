-- uses: meter_outages
WITH intervals AS (
    SELECT site_id, start_ts, end_ts, true AS is_outage FROM meter_outages
    UNION ALL
    SELECT site_id, min(ts), max(ts), false FROM meter_readings WHERE kwh_total_in IS NOT NULL GROUP BY site_id
), located AS (
    SELECT * FROM intervals JOIN sites USING (site_id) WHERE area IS NOT NULL
), states AS (
    SELECT m.area, m.ts, count(*) FILTER (is_outage) AS n_out,
           n_out >= 3 AND n_out * 2 >= count(*) FILTER (NOT is_outage) AS is_down
    FROM (SELECT DISTINCT area, unnest([start_ts, end_ts]) AS ts FROM located) m
    LEFT JOIN located l ON l.area = m.area AND l.start_ts <= m.ts AND m.ts < l.end_ts
    GROUP BY m.area, m.ts
)
SELECT area, min(ts) AS start_ts, max(next_ts) AS end_ts, max(n_out) AS peak_sites_out
FROM (
    SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (NOT is_down) OVER w AS period_no
    FROM states
    WINDOW w AS (PARTITION BY area ORDER BY ts)
)
WHERE is_down
GROUP BY area, period_no

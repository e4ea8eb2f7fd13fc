-- uses: meter_points
SELECT site_id, local_day,
       sum(step) FILTER (NOT is_refused AND counter = 'kwh_total_in') AS kwh_in,
       sum(step) FILTER (NOT is_refused AND counter = 'kwh_total_out') AS kwh_out,
       count(*) FILTER (is_refused) AS n_refused
FROM (
    SELECT site_id, local_day, counter, kwh - lag(kwh) OVER w AS step,
           step < 0 OR step * 3600 > 50 * (epoch(ts) - epoch(lag(ts) OVER w)) AS is_refused
    FROM meter_points UNPIVOT (kwh FOR counter IN (kwh_total_in, kwh_total_out))
    WINDOW w AS (PARTITION BY site_id, counter ORDER BY ts)
)
WHERE step IS NOT NULL
GROUP BY ALL

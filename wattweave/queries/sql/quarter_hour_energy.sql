-- uses: meter_points
WITH readings AS (
    SELECT site_id, counter, epoch(ts)::BIGINT AS t, kwh
    FROM meter_points UNPIVOT (kwh FOR counter IN (kwh_total_in, kwh_total_out))
), boundaries AS (
    SELECT site_id, counter, unnest(generate_series(ceil(min(t) / 900)::BIGINT * 900, max(t), 900)) AS t
    FROM readings
    GROUP BY site_id, counter
), curve AS (
    SELECT b.*, if(p.t = n.t, p.kwh, p.kwh + (n.kwh - p.kwh) * (b.t - p.t) / (n.t - p.t)) AS kwh
    FROM boundaries b
    ASOF JOIN readings p ON b.site_id = p.site_id AND b.counter = p.counter AND b.t >= p.t
    ASOF JOIN readings n ON b.site_id = n.site_id AND b.counter = n.counter AND b.t <= n.t
)
SELECT site_id, to_timestamp(t) AS quarter_ts,
       max(rise) FILTER (counter = 'kwh_total_in') AS kwh_in,
       max(rise) FILTER (counter = 'kwh_total_out') AS kwh_out
FROM (SELECT *, lead(kwh) OVER (PARTITION BY site_id, counter ORDER BY t) - kwh AS rise FROM curve)
GROUP BY ALL
HAVING kwh_in IS NOT NULL

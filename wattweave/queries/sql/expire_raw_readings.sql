-- uses: meter_points
SELECT site_id, slot AS ts, avg(watt) AS watt, arg_min(kwh_total_in, moment) AS kwh_total_in,
       arg_min(kwh_total_out, moment) AS kwh_total_out, count(*) AS n_points
FROM (
    SELECT * RENAME (ts AS moment), if(ts < TIMESTAMPTZ '2024-10-23 00:00:00+00', date_trunc('minute', ts), ts) AS slot
    FROM meter_points
)
GROUP BY ALL

-- uses: meter_points, plug_points
WITH minutes AS (
    SELECT site_id, local_day, minute_ts, count(kwh_total_in) > 0 AS has_meter, count(kwh_total) > 0 AS has_pv
    FROM (SELECT * FROM meter_points UNION ALL BY NAME SELECT * FROM plug_points WHERE room = 'balcony')
    GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM minutes
    GROUP BY site_id
)
SELECT site_id, local_day,
       ((epoch(timezone('Europe/Berlin', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Berlin', local_day::TIMESTAMP))) / 60)::INTEGER AS day_minutes,
       (count(*) FILTER (has_meter))::INTEGER AS meter_minutes,
       (count(*) FILTER (has_pv))::INTEGER AS pv_minutes,
       (count(*) FILTER (has_meter AND has_pv))::INTEGER AS both_minutes,
       meter_minutes / day_minutes AS meter_share
FROM calendar LEFT JOIN minutes USING (site_id, local_day)
GROUP BY site_id, local_day

-- uses: meter_points, fill_meter_gaps
SELECT site_id,
       coalesce(sum(watt) FILTER (watt > 0), 0) / 60000 AS kwh_from_power,
       coalesce(sum(watt) FILTER (watt > 0 AND estimated), 0) / 60000 AS kwh_estimated,
       (SELECT max(kwh_total_in) - min(kwh_total_in) FROM meter_points p WHERE p.site_id = m.site_id)
           AS kwh_from_counter
FROM fill_meter_gaps m
GROUP BY site_id

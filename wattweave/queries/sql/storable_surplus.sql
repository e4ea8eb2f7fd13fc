-- uses: fill_meter_gaps
SELECT site_id, since_six::DATE AS local_day,
       coalesce(sum(-watt) FILTER (hour(since_six) < 12 AND watt < 0), 0) / 60000 AS kwh_day_export,
       coalesce(sum(watt) FILTER (hour(since_six) >= 12 AND watt > 0), 0) / 60000 AS kwh_night_import,
       least(kwh_day_export, kwh_night_import) AS kwh_storable
FROM (SELECT *, timezone('Europe/Berlin', minute_ts) - INTERVAL 6 HOUR AS since_six FROM fill_meter_gaps)
WHERE watt IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT hour(since_six) < 12) = 2

-- uses: fill_meter_gaps
SELECT site_id, min(minute_ts) AS start_ts, count(*) AS n_minutes, count(*) FILTER (estimated) AS n_estimated,
       sum(-watt) / 60000 AS kwh_exported, max(-watt) AS peak_export_w
FROM (
    SELECT *, epoch(minute_ts) / 60 - row_number() OVER (PARTITION BY site_id ORDER BY minute_ts) AS episode_no
    FROM fill_meter_gaps
    WHERE watt < 0
)
GROUP BY site_id, episode_no
HAVING count(*) >= 15

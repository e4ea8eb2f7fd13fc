-- uses: meter_points
SELECT site_id, to_timestamp((floor(epoch(ts) / 300) - steps_back) * 300) AS window_start,
       count(*) AS n_points, avg(watt) AS mean_w, max(watt) AS max_w
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM meter_points WHERE watt IS NOT NULL)
GROUP BY ALL
HAVING n_points >= 3 AND mean_w > 2000

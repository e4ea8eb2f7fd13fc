-- uses: upload_points
SELECT measurement, field_name, count(DISTINCT (site_id, tag_text)) AS n_series, count(*) AS n_points,
       count(*) / any_value(n_all) AS fill_share, min(ts) AS first_ts, max(ts) AS last_ts,
       min(field_value) AS min_value, max(field_value) AS max_value
FROM upload_points
JOIN (SELECT measurement, count(DISTINCT (site_id, tag_text, ts)) AS n_all FROM upload_points GROUP BY ALL)
    USING (measurement)
GROUP BY measurement, field_name

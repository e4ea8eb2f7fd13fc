-- uses: fill_meter_gaps
SELECT area, minute_ts, count(*) AS n_sites, count(*) FILTER (estimated) AS n_estimated,
       sum(greatest(watt, 0)) AS import_w, sum(greatest(-watt, 0)) AS export_w
FROM fill_meter_gaps LEFT JOIN sites USING (site_id)
WHERE watt IS NOT NULL
GROUP BY ALL

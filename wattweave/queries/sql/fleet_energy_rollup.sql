-- uses: daily_energy
SELECT CASE grouping(area, week_start) WHEN 0 THEN 'area_week' WHEN 1 THEN 'area' WHEN 2 THEN 'week' ELSE 'fleet' END
           AS grain,
       area, week_start, count(DISTINCT site_id) AS n_sites, count(*) AS n_site_days,
       sum(greatest(kwh_in, 0)) AS kwh_in, sum(greatest(kwh_out, 0)) AS kwh_out, sum(greatest(kwh_pv, 0)) AS kwh_pv
FROM (SELECT *, date_trunc('week', local_day)::DATE AS week_start FROM daily_energy LEFT JOIN sites USING (site_id))
GROUP BY CUBE (area, week_start)
HAVING count(*) > 0

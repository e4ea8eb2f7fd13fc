-- uses: minute_balance
SELECT site_id, size_percent, sum(pv_w * size_percent / 100) / 60000 AS kwh_pv,
       sum(least(load_w, pv_w * size_percent / 100)) / 60000 AS kwh_saved
FROM (SELECT *, unnest([50, 100, 150, 200]) AS size_percent FROM minute_balance)
WHERE load_w IS NOT NULL AND pv_w > 0
GROUP BY ALL

-- uses: plug_points
SELECT site_id, room, max(kwh_total) - min(kwh_total) AS kwh
FROM plug_points
WHERE kwh_total IS NOT NULL
GROUP BY ALL

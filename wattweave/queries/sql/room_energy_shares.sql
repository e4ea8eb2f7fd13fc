-- uses: plug_points, daily_energy
WITH openings AS (
    SELECT site_id, room, local_day, arg_min(kwh_total, ts) AS kwh
    FROM plug_points
    WHERE room IS DISTINCT FROM 'balcony' AND kwh_total IS NOT NULL
    GROUP BY ALL
), households AS (
    SELECT site_id, local_day,
           CASE WHEN site_id IN (SELECT site_id FROM plug_points WHERE room = 'balcony')
                THEN round(kwh_in - kwh_out + kwh_pv, 3) ELSE kwh_in END
               AS kwh_household
    FROM daily_energy
)
SELECT a.site_id, a.room, a.local_day, round_even((b.kwh - a.kwh) * 1000, 0) / 1000 AS kwh_room, kwh_household,
       if(kwh_household > 0, kwh_room / kwh_household, NULL) AS room_share
FROM openings a
JOIN openings b ON a.site_id = b.site_id AND a.room IS NOT DISTINCT FROM b.room AND b.local_day = a.local_day + 1
LEFT JOIN households h ON h.site_id = a.site_id AND h.local_day = a.local_day

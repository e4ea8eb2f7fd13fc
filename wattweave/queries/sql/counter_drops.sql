-- uses: union_points
SELECT site_id, room, field_name AS counter_name, ts, lag(field_value) OVER w AS kwh_before, field_value AS kwh_after,
       CASE WHEN lead(field_value) OVER w IS NULL THEN 'open'
            WHEN lead(field_value) OVER w >= kwh_before THEN 'glitch'
            ELSE 'reset' END AS drop_kind
FROM union_points
WHERE field_name LIKE 'kwh%'
WINDOW w AS (PARTITION BY site_id, room, field_name ORDER BY ts)
QUALIFY kwh_after < kwh_before

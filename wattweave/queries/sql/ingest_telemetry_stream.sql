-- uses: accepted_messages
SELECT measurement, site_id, room, ts, arg_max(COLUMNS('^(watt|kwh)'), seq)
FROM accepted_messages
GROUP BY measurement, site_id, room, ts

-- uses: plug_points
WITH slots AS (
    SELECT site_id, room, floor(epoch(ts) / 900)::BIGINT AS slot,
           avg(watt_now) AS watt_now, avg(watt_last) AS watt_last, arg_max(kwh_total, ts) AS kwh_total
    FROM plug_points
    GROUP BY ALL
), grid AS (
    SELECT site_id, room, unnest(generate_series(min(slot), max(slot))) AS slot FROM slots GROUP BY site_id, room
)
SELECT g.site_id, g.room, to_timestamp(g.slot * 900) AS slot_ts, watt_now, watt_last, kwh_total
FROM grid g LEFT JOIN slots s ON g.site_id = s.site_id AND g.room IS NOT DISTINCT FROM s.room AND g.slot = s.slot

-- Means add their values in time order, which decides rounding ties.
-- uses: plug_points, plug_counter_power
WITH occupied AS (
    SELECT p.site_id, p.room, minute_ts,
           list_avg(list(watt_last ORDER BY p.ts)) AS measured,
           list_avg(list(smoothed_w ORDER BY p.ts)) AS derived,
           arg_max(kwh_total, p.ts) AS kwh_total
    FROM plug_points p
    JOIN plug_counter_power c ON p.site_id = c.site_id AND p.room IS NOT DISTINCT FROM c.room AND p.ts = c.ts
    GROUP BY ALL
), grid AS (
    SELECT site_id, room,
           to_timestamp(unnest(generate_series(epoch(min(minute_ts))::BIGINT, epoch(max(minute_ts))::BIGINT, 60)))
               AS minute_ts
    FROM occupied
    GROUP BY site_id, room
), filled AS (
    SELECT g.*, measured, kwh_total,
           last_value(derived IGNORE NULLS) OVER (PARTITION BY g.site_id, g.room ORDER BY g.minute_ts DESC)
               AS estimate
    FROM grid g
    LEFT JOIN occupied o ON g.site_id = o.site_id AND g.room IS NOT DISTINCT FROM o.room AND g.minute_ts = o.minute_ts
)
SELECT site_id, room, minute_ts, round_even(coalesce(measured, estimate) * 10, 0) / 10 AS watt_last,
       kwh_total, measured IS NULL AND estimate IS NOT NULL AS estimated
FROM filled

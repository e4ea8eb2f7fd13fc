-- uses: plug_messages
SELECT site_id, room, to_timestamp((floor(epoch(ts) / 60) - age) * 60) AS minute_ts, watt, age > 1 AS recovered
FROM (SELECT *, unnest(watts) AS watt, generate_subscripts(watts, 1) - 1 AS age FROM plug_messages)
WHERE age > 0
QUALIFY row_number() OVER (PARTITION BY site_id, room, minute_ts ORDER BY age, seq DESC) = 1

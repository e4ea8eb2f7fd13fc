-- uses: union_points
SELECT measurement
       || coalesce(',room=' || replace(regexp_replace(nullif(room, ''), '[\\,= ]', '\\\0', 'g'), chr(10), '\n'), '')
       || ',site_id=' || site_id
       || ' ' || string_agg(field_name || '=' || digits, ',' ORDER BY field_name)
       || ' ' || epoch(ts)::BIGINT AS line_text
FROM (
    SELECT *, regexp_replace(field_value::VARCHAR::DECIMAL(38, 22)::VARCHAR, '(\.\d+?)0*$', '\1') AS digits
    FROM union_points
)
GROUP BY measurement, site_id, room, ts

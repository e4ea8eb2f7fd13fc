-- The newest usable value of each field of the tagged points.
WITH writes AS (
    SELECT DISTINCT ON (seq) * FROM point_writes WHERE measurement <> ''
), tags AS (
    SELECT seq, tag_name, arg_max(tag_value, place) AS tag_value
    FROM (SELECT seq, unnest(tag_set, recursive := true), generate_subscripts(tag_set, 1) AS place FROM writes)
    WHERE tag_name <> '' AND tag_value <> ''
    GROUP BY ALL
), series AS (
    SELECT seq, any_value(tag_value) FILTER (tag_name = 'room') AS room,
           list((tag_name, tag_value) ORDER BY tag_name) FILTER (tag_name <> 'room') AS other_tags,
           string_agg(
               regexp_replace(tag_name, '[\\,= ]', '\\\0', 'g')
               || '=' || regexp_replace(tag_value, '[\\,= ]', '\\\0', 'g'),
               ',' ORDER BY tag_name
           ) AS tag_text
    FROM tags
    GROUP BY seq
), fields AS (
    SELECT seq, unnest(field_set, recursive := true), generate_subscripts(field_set, 1) AS place FROM writes
)
SELECT site_id, measurement, coalesce(tag_text, '') AS tag_text, room,
       to_timestamp(floor(epoch(coalesce(ts, received_at)))) AS ts, field_name,
       first(field_value ORDER BY seq DESC, place DESC) AS field_value, max(seq) AS seq,
       any_value(other_tags) AS other_tags
FROM writes JOIN fields USING (seq) LEFT JOIN series USING (seq)
WHERE field_name <> '' AND isfinite(field_value)
GROUP BY 1, 2, 3, 4, 5, 6

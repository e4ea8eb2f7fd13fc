-- uses: tagged_fields
SELECT max(seq) AS seq, site_id, room, ts,
       any_value(field_value) FILTER (field_name = 'watt_now') AS watt_now,
       any_value(field_value) FILTER (field_name = 'watt_last') AS watt_last,
       any_value(field_value) FILTER (field_name = 'kwh_total') AS kwh_total,
       tag_text,
       map_from_entries(coalesce(any_value(other_tags), [])) AS other_tags,
       map_from_entries(coalesce(
           list((field_name, field_value) ORDER BY field_name)
               FILTER (field_name NOT IN ('watt_now', 'watt_last', 'kwh_total')), []
       )) AS other_fields
FROM tagged_fields
WHERE measurement = 'plug'
GROUP BY ALL

-- uses: tagged_fields
SELECT site_id, measurement, tag_text, ts, field_name, field_value
FROM tagged_fields

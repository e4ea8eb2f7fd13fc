SELECT site_id, ts,
       arg_max(scaled, seq) FILTER (field_name = 'Power_cur') AS watt,
       arg_max(scaled, seq) FILTER (field_name = 'Total_in') AS kwh_total_in,
       arg_max(scaled, seq) FILTER (field_name = 'Total_out') AS kwh_total_out
FROM (SELECT *, round(raw_value / divisor, decimals) AS scaled FROM register_readings JOIN register_map USING (code))
WHERE isfinite(raw_value)
GROUP BY ALL

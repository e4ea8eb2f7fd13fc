SELECT site_id, ts, field_name, count(*) AS n_writes, count(DISTINCT written) AS n_values,
       arg_min(written, seq) AS oldest_value, arg_max(written, seq) AS newest_value
FROM (SELECT DISTINCT * FROM meter_readings) UNPIVOT (written FOR field_name IN (watt, kwh_total_in, kwh_total_out))
GROUP BY ALL
HAVING n_values > 1

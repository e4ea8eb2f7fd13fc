-- uses: accepted_messages
SELECT measurement, device, site_id, seq, ts, coalesce(watt, watt_now) AS power_w,
       coalesce(kwh_total_in, kwh_total) AS kwh
FROM accepted_messages
QUALIFY row_number() OVER (PARTITION BY measurement, device ORDER BY ts DESC, seq DESC) = 1

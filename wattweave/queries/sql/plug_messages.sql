-- The accepted plug messages with everything in them. printf rounds the exact binary value.
-- uses: routed_messages
WITH parsed AS (
    SELECT seq, device, site_id, room, received_at,
           (document -> '$.apower')::VARCHAR AS power,
           (document -> '$.aenergy.total')::VARCHAR AS total,
           (document -> '$.aenergy.minute_ts')::VARCHAR AS clock,
           (document -> '$.temperature.tC')::VARCHAR AS celsius,
           [try_cast(regexp_replace(entry::VARCHAR, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE)
            FOR entry IN json_extract(document, '$.aenergy.by_minute[*]')] AS entries
    FROM routed_messages JOIN devices USING (device)
    WHERE measurement = 'plug'
), typed AS (
    SELECT *,
           try_cast(regexp_replace(power, '^"(-?\d+(\.\d+)?)"$', '\1') AS DOUBLE) AS watt_now,
           try_cast(total AS DOUBLE) AS total_wh,
           trunc(try_cast(regexp_replace(clock, '^"(-?\d+)"$', '\1') AS DOUBLE)) AS epoch_s
    FROM parsed
)
SELECT seq, device, site_id, room, received_at, to_timestamp(epoch_s) AS ts, watt_now,
       [printf('%.1f', entry * 60 / 1000)::DOUBLE FOR entry IN entries] AS watts,
       printf('%.3f', total_wh / 1000)::DOUBLE AS kwh_total,
       try_cast(celsius AS DOUBLE) AS temperature_c
FROM typed
WHERE watt_now IS NOT NULL AND total_wh IS NOT NULL AND epoch_s BETWEEN -62135596800 AND 253402300799
  AND len(entries) >= 2 AND list_count(entries) = len(entries)

-- DuckDB takes the later instant of a repeated local time, so that case is moved back an hour.
-- uses: routed_messages
WITH parsed AS (
    SELECT seq, device, site_id, document,
           document ->> '$.Time' AS clock_text,
           try_strptime(clock_text, '%Y-%m-%dT%H:%M:%S') AS clock,
           timezone('Europe/Berlin', clock) AS later,
           [json_type(document, '$.Meter.Power_cur'), json_type(document, '$.Meter.Total_in'),
            json_type(document, '$.Meter.Total_out')] AS kinds
    FROM routed_messages JOIN devices USING (device)
    WHERE measurement = 'meter'
)
SELECT seq, device, site_id,
       if(timezone('Europe/Berlin', later - INTERVAL 1 HOUR) = clock, later - INTERVAL 1 HOUR, later) AS ts,
       try_cast(document ->> '$.Meter.Power_cur' AS DOUBLE) AS watt,
       try_cast(document ->> '$.Meter.Total_in' AS DOUBLE) AS kwh_total_in,
       try_cast(document ->> '$.Meter.Total_out' AS DOUBLE) AS kwh_total_out
FROM parsed
WHERE regexp_full_match(clock_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND clock IS NOT NULL
  AND len([kind FOR kind IN kinds IF kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) = 3
  AND kinds <> ['NULL', 'NULL', 'NULL']

-- uses: routed_messages
SELECT seq, device, received_at,
       try_cast(trunc(try_cast((document -> '$.Meter.Power_cur')::VARCHAR AS DOUBLE)) AS INTEGER) AS watt
FROM routed_messages
WHERE measurement = 'meter' AND watt IS NOT NULL

-- The accepted messages of both measurements.
-- uses: decode_meter_messages, decode_plug_messages
SELECT 'meter' AS measurement, * FROM decode_meter_messages
UNION ALL BY NAME
SELECT 'plug' AS measurement, * FROM decode_plug_messages

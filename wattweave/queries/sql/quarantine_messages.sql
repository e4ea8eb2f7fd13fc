-- uses: routed_messages, decode_meter_messages, decode_plug_messages
SELECT seq, measurement,
       CASE WHEN device NOT IN (SELECT device FROM devices) THEN 'unknown_device'
            WHEN document IS NULL THEN 'not_json_object'
            ELSE 'bad_field' END AS reason,
       topic, payload, received_at
FROM routed_messages
WHERE seq NOT IN (SELECT seq FROM decode_meter_messages UNION ALL SELECT seq FROM decode_plug_messages)

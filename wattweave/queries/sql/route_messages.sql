-- uses: routed_messages
SELECT DISTINCT seq, m.topic, measurement, device, site_id, room
FROM messages m LEFT JOIN routed_messages USING (seq) LEFT JOIN devices USING (device)

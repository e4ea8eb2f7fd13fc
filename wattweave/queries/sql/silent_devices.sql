-- uses: routed_messages
SELECT device, site_id, room, max(received_at) AS last_seen
FROM devices
LEFT JOIN (SELECT * FROM routed_messages WHERE received_at <= TIMESTAMPTZ '2024-10-30 12:00:00+00') USING (device)
GROUP BY ALL
HAVING last_seen IS NULL OR last_seen < TIMESTAMPTZ '2024-10-30 11:00:00+00'

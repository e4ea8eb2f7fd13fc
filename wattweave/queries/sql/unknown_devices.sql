-- uses: routed_messages
SELECT topic, device, count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM routed_messages ANTI JOIN devices USING (device)
GROUP BY ALL

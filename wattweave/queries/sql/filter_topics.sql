-- uses: routed_messages
SELECT seq, topic, payload, received_at
FROM routed_messages
WHERE topic NOT LIKE '$%'

-- uses: routed_messages
WITH RECURSIVE members AS (
    SELECT seq, NULL::VARCHAR AS key_path, document AS content FROM routed_messages
    UNION ALL
    SELECT seq, concat_ws('.', key_path, member.key), member.value
    FROM (SELECT * FROM members WHERE json_type(content) = 'OBJECT'), json_each(content) AS member
)
SELECT measurement, key_path,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT seq) AS n_messages, count(DISTINCT device) AS n_devices, min(received_at) AS first_seen
FROM members JOIN routed_messages USING (seq)
WHERE key_path IS NOT NULL
GROUP BY ALL

-- Each meter or plug message once, with its device and, if that is a JSON object, its payload as a document.
SELECT *, string_split(topic, '/')[if(measurement = 'meter', 2, 1)] AS device,
       CASE WHEN regexp_matches(payload, '^\s*\{') THEN try_cast(payload AS JSON) END AS document
FROM (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(topic, 'tele/[^/]*/SENSOR') THEN 'meter'
                WHEN regexp_full_match(topic, '[^/]*/status/switch:0') THEN 'plug' END AS measurement
    FROM messages
)
WHERE measurement IS NOT NULL

-- For a collector whose filters take all meter and plug topics. The first run reads Gauge where the second reads Meter.
-- uses: decode_meter_messages, decode_plug_messages, quarantine_messages, filter_topics
WITH renamed AS (
    SELECT * REPLACE (replace(replace(payload, '"Meter"', '"Other"'), '"Gauge"', '"Meter"') AS payload) FROM messages
), first_run AS (
    SELECT 'meter' AS measurement, * FROM (WITH messages AS (FROM renamed) SELECT * FROM ({decode_meter_messages}))
    UNION ALL BY NAME SELECT 'plug' AS measurement, * FROM decode_plug_messages
), stored AS (
    SELECT *, 'accepted' AS outcome FROM first_run
    UNION ALL BY NAME
    SELECT 'meter' AS measurement, *, 'recovered' AS outcome FROM decode_meter_messages ANTI JOIN first_run USING (seq)
)
SELECT seq, measurement, outcome, NULL::VARCHAR AS reason, site_id, room, ts,
       arg_max(coalesce(watt, watt_now), seq) OVER (PARTITION BY measurement, site_id, room, ts) AS stored_w
FROM stored SEMI JOIN filter_topics USING (seq)
UNION ALL BY NAME
SELECT seq, measurement, 'refused' AS outcome, reason
FROM quarantine_messages SEMI JOIN filter_topics USING (seq) ANTI JOIN stored USING (seq)

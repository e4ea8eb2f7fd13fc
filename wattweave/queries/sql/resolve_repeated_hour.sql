-- uses: decode_meter_messages, routed_messages
SELECT seq, site_id, ts AS stored_ts,
       if(received_at > ts + INTERVAL 30 MINUTE, ts + INTERVAL 1 HOUR, ts) AS resolved_ts,
       resolved_ts <> ts AS moved, kwh_total_in
FROM decode_meter_messages JOIN routed_messages USING (seq)
WHERE timezone('Europe/Berlin', ts) = timezone('Europe/Berlin', ts + INTERVAL 1 HOUR)

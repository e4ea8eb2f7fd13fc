-- uses: accepted_messages, routed_messages
WITH lags AS (
    SELECT a.device, (floor(epoch(received_at)) - epoch(ts))::BIGINT AS lag_s
    FROM accepted_messages a JOIN routed_messages USING (seq)
), medians AS (
    SELECT device, list(lag_s ORDER BY lag_s)[(count(*) + 1) // 2] AS median_lag_s FROM lags GROUP BY device
)
SELECT device, count(*) AS n_messages, min(lag_s) AS min_lag_s, median_lag_s, max(lag_s) AS max_lag_s,
       abs(median_lag_s) > 60 AS clock_wrong, count(*) FILTER (lag_s > median_lag_s + 300) AS n_late
FROM lags JOIN medians USING (device)
GROUP BY device, median_lag_s

-- Means add their values in time order, which decides rounding ties.
-- uses: meter_points, meter_net_power
WITH occupied AS (
    SELECT site_id, minute_ts,
           list_avg(list(watt ORDER BY ts)) AS measured,
           list_avg(list(net_w ORDER BY ts)) AS derived,
           arg_max(kwh_total_in, ts) AS kwh_total_in,
           arg_max(kwh_total_out, ts) AS kwh_total_out
    FROM meter_points JOIN meter_net_power USING (site_id, ts)
    GROUP BY ALL
), grid AS (
    SELECT site_id,
           to_timestamp(unnest(generate_series(epoch(min(minute_ts))::BIGINT, epoch(max(minute_ts))::BIGINT, 60)))
               AS minute_ts
    FROM occupied
    GROUP BY site_id
), filled AS (
    SELECT *, last_value(derived IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY minute_ts DESC) AS estimate
    FROM grid LEFT JOIN occupied USING (site_id, minute_ts)
)
SELECT site_id, minute_ts, round_even(coalesce(measured, estimate) * 10, 0) / 10 AS watt,
       kwh_total_in, kwh_total_out, measured IS NULL AND estimate IS NOT NULL AS estimated
FROM filled

-- uses: fill_meter_gaps
SELECT site_id, date_trunc('month', timezone('Europe/Berlin', quarter_ts))::DATE AS month_start,
       (row_number() OVER (PARTITION BY site_id, month_start ORDER BY total DESC, quarter_ts))::INTEGER AS peak_no,
       quarter_ts, total::DOUBLE / 15 AS demand_w
FROM (
    SELECT site_id, to_timestamp(floor(epoch(minute_ts) / 900) * 900) AS quarter_ts,
           sum(greatest(watt, 0)::DECIMAL(30, 1)) AS total
    FROM fill_meter_gaps
    GROUP BY ALL
    HAVING count(watt) = 15
)
QUALIFY peak_no <= 3

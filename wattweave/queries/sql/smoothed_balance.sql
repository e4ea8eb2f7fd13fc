-- uses: minute_balance
SELECT site_id, minute_ts, if(mean_load < 0, 0, mean_load) AS load_w, mean_pv AS pv_w,
       least(load_w, mean_pv) AS saving_w
FROM (
    SELECT site_id, minute_ts, avg(meter_w + pv_w) OVER nine AS mean_load, avg(pv_w) OVER nine AS mean_pv
    FROM minute_balance
    WINDOW nine AS (PARTITION BY site_id ORDER BY minute_ts ROWS 8 PRECEDING)
)

-- uses: minute_balance
SELECT *, if(kwh_pv > 0, kwh_saved / kwh_pv, NULL) AS self_consumption,
       if(kwh_load > 0, kwh_saved / kwh_load, NULL) AS self_sufficiency
FROM (
    SELECT site_id, date_trunc('week', timezone('Europe/Berlin', minute_ts))::DATE AS week_start, count(*) AS n_minutes,
           sum(load_w) / 60000 AS kwh_load, sum(pv_w) / 60000 AS kwh_pv, sum(saving_w) / 60000 AS kwh_saved
    FROM minute_balance
    WHERE meter_w IS NOT NULL AND pv_w IS NOT NULL
    GROUP BY ALL
)

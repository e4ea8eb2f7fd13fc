-- uses: minute_balance
WITH days AS (
    SELECT site_id, timezone('Europe/Berlin', minute_ts)::DATE AS local_day,
           sum(round(saving_w * 10)) / 10 / 60000 AS saved, sum(import_w) / 60000 AS imported
    FROM minute_balance
    GROUP BY ALL
), calendar AS (
    SELECT site_id, unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM days
    GROUP BY site_id
)
SELECT site_id, local_day, round_even(coalesce(saved, 0) * 10, 0) / 10 AS kwh_saved,
       coalesce(imported, 0) AS kwh_import
FROM calendar LEFT JOIN days USING (site_id, local_day)

-- uses: daily_energy, daily_savings
SELECT site_id, local_day, kwh_in, kwh_out, kwh_pv, kwh_saved
FROM daily_savings LEFT JOIN daily_energy USING (site_id, local_day)
QUALIFY local_day < max(local_day) OVER (PARTITION BY site_id)

-- uses: daily_energy
SELECT site_id, local_day, area, kwh_pv * 1000 / pv_peak_w AS kwh_per_kwp,
       median(kwh_per_kwp) OVER peers AS area_median,
       kwh_per_kwp / nullif(area_median, 0) AS peer_ratio,
       coalesce(peer_ratio < 0.5, false) AS underperforming
FROM daily_energy JOIN sites USING (site_id)
WHERE kwh_pv >= 0 AND area IS NOT NULL AND isfinite(pv_peak_w) AND pv_peak_w > 0
WINDOW peers AS (PARTITION BY area, local_day)
QUALIFY count(*) OVER peers >= 3

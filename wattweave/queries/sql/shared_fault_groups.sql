-- uses: meter_outages
WITH RECURSIVE located AS (
    SELECT * FROM meter_outages JOIN sites USING (site_id)
), links AS (
    SELECT a.site_id, b.site_id AS other
    FROM located a JOIN located b ON a.area = b.area AND a.site_id <> b.site_id
    WHERE abs(epoch(a.start_ts) - epoch(b.start_ts)) <= 600 AND abs(epoch(a.end_ts) - epoch(b.end_ts)) <= 600
    GROUP BY ALL
    HAVING count(*) >= 2
), reached AS (
    SELECT DISTINCT site_id, site_id AS member FROM meter_readings
    UNION
    SELECT r.site_id, l.other FROM reached r JOIN links l ON l.site_id = r.member
)
SELECT site_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY site_id

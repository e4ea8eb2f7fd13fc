WITH recent_meter AS (SELECT * FROM meter_readings WHERE ts > TIMESTAMPTZ '2024-09-30 12:00:00+00'),
     recent_plug AS (SELECT * FROM plug_readings WHERE ts > TIMESTAMPTZ '2024-09-30 12:00:00+00' AND room = 'balcony')
SELECT * FROM (
    WITH meter_readings AS (FROM recent_meter), plug_readings AS (FROM recent_plug)
    SELECT * FROM ({daily_report})
)

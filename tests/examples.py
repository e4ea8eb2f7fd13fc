"""A few minutes of example readings from one household, small enough to verify by hand."""

from tests.helpers import utc_ts

METER_READINGS = [
    (utc_ts("10:00:00"), 100, 10.000, 5.000),
    (utc_ts("10:00:30"), 140, 10.001, 5.000),
    (utc_ts("10:03:00"), 300, 10.026, 5.000),
    (utc_ts("10:03:30"), 200, 10.028, 5.000),
    (utc_ts("10:05:30"), -280, 10.028, 5.010),
]
SOLAR_READINGS = [
    (utc_ts("10:00"), None, 50, 2.000),
    (utc_ts("10:01"), None, 70, 2.001),
    (utc_ts("10:02"), None, 110, 2.003),
    (utc_ts("10:05"), None, 310, 2.018),
    (utc_ts("10:06"), None, 290, 2.023),
]

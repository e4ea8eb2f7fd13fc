"""Fleet-wide defaults. Every job that uses one also accepts it as an argument."""

# Time zone of the meter clocks. It also defines the day, week and month boundaries in reports.
LOCAL_TIME_ZONE = "Europe/Berlin"

# The plug in this room measures a site's solar production.
SOLAR_ROOM = "balcony"

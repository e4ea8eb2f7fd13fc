"""Power and energy unit conversions, and household energy balance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, rint

from wattweave.functions.numbers import clip_lower, round_exact


def wh_to_kwh(watt_hours: Column) -> Column:
    """Convert Wh to kWh, rounded to three decimals to match the stored precision of plug counters."""
    return round_exact(watt_hours / 1000, 3)


def minute_energy_to_watts(milliwatt_hours: Column) -> Column:
    """Convert one minute's energy in mWh to mean power in watts, rounded to one decimal."""
    return round_exact(milliwatt_hours * 60 / 1000, 1)


def rate_to_watts(kwh_per_second: Column) -> Column:
    """Convert an energy counter's rate of change from kWh per second to watts."""
    return kwh_per_second * 1000 * 3600


def watt_minutes_to_kwh(watts: Column) -> Column:
    """Convert power in watts, sustained for one minute, to kWh."""
    return watts / 60 / 1000


def sum_watts(watts: Column) -> Column:
    """Sum power values that have one decimal place, returning 0 if there are none.

    Summing whole tenths of a watt is exact, so the result does not depend on how rows are partitioned.
    """
    return coalesce(F.sum(rint(watts * 10)), lit(0.0)) / 10


def sum_kwh(watts: Column) -> Column:
    """Aggregate per-minute power values that have one decimal place into kWh, returning 0 if there are none."""
    return sum_watts(watts) / 60_000


def household_load_watts(meter_w: Column, pv_w: Column) -> Column:
    """Return household load as grid plus solar power, clipped at zero; null if either input is null."""
    return clip_lower(meter_w + pv_w)


def self_consumption(load_w: Column | str, pv_w: Column | str) -> Column:
    """Return the solar power consumed on site. If the load is null, all production counts as self-consumed."""
    return least(load_w, pv_w)

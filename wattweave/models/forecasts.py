"""Hourly predictions, trained on data before a cutoff and returned with the actuals from the cutoff onwards."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    median,
    nvl2,
    pmod,
    rint,
    try_divide,
    zeroifnull,
)

from wattweave.functions.numbers import clip_lower
from wattweave.functions.timestamps import (
    SECONDS_PER_HOUR,
    add_seconds,
    timestamp_lit,
    local_hour,
)
from wattweave.operators.grid import resample
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import get_field_points
from wattweave.plans.fleet import filter_solar_plants
from wattweave.schemas import METER, SOLAR, Measurement
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.workspace import materialise

# Each forecast uses the same hour of day (double weight) and the two adjacent hours.
_HOUR_OFFSETS = [-1, 0, 0, 1]
# Weight of a plant's prior gain, in equivalent hours of its neighbours running at peak output.
_PRIOR_HOURS = 0.1


def compute_hourly_power(
    writes: DataFrame, measurement: Measurement, field: str
) -> DataFrame:
    """Return the mean of a power field as ``actual_w``, per series and ``hour_ts``."""
    points = get_field_points(writes, measurement, field)
    return resample(
        points,
        measurement.keys,
        SECONDS_PER_HOUR,
        "hour_ts",
        avg(field).alias("actual_w"),
    )


def forecast_hourly_power(
    meter_writes: DataFrame, cutoff: datetime, zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Forecast each site's net power from ``cutoff`` onwards as its historical median around that time of day.

    The median is robust to spikes and one-off appliance runs. ``baseline_w`` is the site's historical mean,
    which is also the fallback for a time of day with no history.
    """
    hours = materialise(
        compute_hourly_power(meter_writes, METER, "watt").withColumn(
            "hour", local_hour("hour_ts", zone)
        )
    )
    train, test = _split(hours, cutoff)
    baselines = train.groupBy("site_id").agg(avg("actual_w").alias("baseline_w"))
    hourly_medians = (
        train.withColumn("offset", explode(lit(_HOUR_OFFSETS)))
        .groupBy("site_id", pmod(col("hour") + col("offset"), 24).alias("hour"))
        .agg(median("actual_w").alias("typical_w"))
    )
    forecast_w = _quantise_power(coalesce("typical_w", "baseline_w")).alias(
        "forecast_w"
    )
    scored = test.join(baselines, "site_id").join(
        hourly_medians, ["site_id", "hour"], "left"
    )
    return scored.select("site_id", "hour_ts", "actual_w", "baseline_w", forecast_w)


def predict_pv_from_neighbours(
    solar_writes: DataFrame, sites: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict each plant's output from ``cutoff`` onwards from the other plants in the same area and hour.

    The neighbours' mean output per installed watt (``sky``) is a proxy for irradiance. It is multiplied by
    a gain per plant and UTC hour of day, which captures orientation and shading. With little history, the
    hourly gain shrinks towards the plant's overall gain, which in turn shrinks towards its installed capacity.
    ``baseline_w`` is the plant's historical mean for that hour of day.
    """
    hours = compute_hourly_power(solar_writes, SOLAR, "watt_last").withColumn(
        "hour", local_hour("hour_ts", "UTC")
    )
    enriched = lookup_join(
        hours, filter_solar_plants(sites), "site_id", spread_by="hour_ts", how="inner"
    )
    # Integer millionths sum exactly, so subtracting a plant from its area's total leaves no rounding error.
    plants = materialise(
        enriched.withColumn(
            "millionths", rint(col("actual_w") / col("pv_peak_w") * 1e6)
        )
    )
    area_totals = plants.groupBy("area", "hour_ts").agg(
        F.sum("millionths").alias("area_sum"), count("*").alias("n_plants")
    )
    irradiance = clip_lower(
        try_divide(col("area_sum") - col("millionths"), col("n_plants") - 1) / 1e6
    )
    train, test = _split(
        plants.join(area_totals, ["area", "hour_ts"]).withColumn("sky", irradiance),
        cutoff,
    )

    def estimate_gain(
        total_output: Column, total_irradiance: Column, prior: Column
    ) -> Column:
        return (zeroifnull(total_output) + prior * _PRIOR_HOURS) / (
            zeroifnull(total_irradiance) + _PRIOR_HOURS
        )

    history = train.groupBy("site_id", "pv_peak_w", "hour").agg(
        avg("actual_w").alias("baseline_w"),
        F.sum(nvl2("sky", "actual_w", lit(None))).alias("output"),
        F.sum("sky").alias("sunshine"),
    )
    site_window = Window.partitionBy("site_id")
    overall_gain = estimate_gain(
        F.sum("output").over(site_window),
        F.sum("sunshine").over(site_window),
        col("pv_peak_w"),
    )
    hourly_gain = estimate_gain(col("output"), col("sunshine"), overall_gain)
    gains = history.select("site_id", "hour", "baseline_w", hourly_gain.alias("gain"))
    predicted_w = _quantise_power(clip_lower(col("sky") * col("gain"))).alias(
        "predicted_w"
    )
    scored = test.filter(isnotnull("sky")).join(gains, ["site_id", "hour"])
    return scored.select("site_id", "hour_ts", "actual_w", "baseline_w", predicted_w)


def _split(hours: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into training hours that end by ``cutoff`` and test hours that start at or after it."""
    cutoff_ts = timestamp_lit(cutoff)
    return hours.filter(
        add_seconds("hour_ts", SECONDS_PER_HOUR) <= cutoff_ts
    ), hours.filter(col("hour_ts") >= cutoff_ts)


def _quantise_power(watts: Column) -> Column:
    """Round off the low-order bits, which depend on summation order. Decimal means never tie on this binary grid."""
    return rint(watts * 2**20) / 2**20

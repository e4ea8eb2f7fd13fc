"""Appliance detection from a power time series.

An appliance cycle is a rising edge followed by a falling edge of similar magnitude (Hart, Proceedings
of the IEEE 80(12), 1992). Cycles with similar power are attributed to the same appliance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
    when,
)

from wattweave.operators.runs import summarise_runs
from wattweave.operators.series import SeriesSpec, with_previous_row

MINUTE_SERIES = SeriesSpec(["site_id"], "minute_ts")

# Solar output and background load drift by less than this between two readings.
_DRIFT_W = 35
# Roughly the power of a small fridge.
_MIN_APPLIANCE_W = 60
# Logarithmic power bins, each about ten percent wide.
_BINS_PER_LOG_UNIT = 10
# Two steps match if their bins differ by at most this much.
_BIN_TOLERANCE = 2
_MIN_RUNS = 3


def power_bin(watts: Column) -> Column:
    """Return the logarithmic bin index of a power value: 0 for the smallest appliance, null for standby."""
    return when(
        watts >= _MIN_APPLIANCE_W,
        (log(watts / _MIN_APPLIANCE_W) * _BINS_PER_LOG_UNIT).cast("int"),
    )


def detect_power_steps(changes: DataFrame) -> DataFrame:
    """Return the ``start_ts`` and ``step_w`` of every switching event, given the per-minute ``change_w``.

    A mid-minute switch affects two per-minute means, so consecutive changes with the same sign are merged into one step.
    Background drift continues during a step, so it is estimated from the adjacent rows and subtracted.
    """
    change = col("change_w")
    window = MINUTE_SERIES.within_chunk
    is_jump = F.abs(change) > _DRIFT_W
    drift = coalesce(
        *[shift(when(~is_jump, change)).over(window) for shift in (lag, lead)], lit(0.0)
    )
    continues_step = change * lag(when(is_jump, change)).over(window) > 0
    jumps = changes.withColumns(
        {"jump_w": change - drift, "goes_on": continues_step}
    ).filter(is_jump)
    steps = summarise_runs(
        jumps, MINUTE_SERIES, col("goes_on"), {"step_w": (F.sum, "jump_w")}
    )
    return steps.filter(F.abs("step_w") >= _MIN_APPLIANCE_W)


def detect_appliance_cycles(steps: DataFrame) -> DataFrame:
    """Return ``on_ts``, ``off_ts`` and ``power_w`` for each falling step whose previous similar-sized step was rising.

    Each step is replicated into every bin within the tolerance. The previous row in a bin is then the matching step,
    regardless of the time elapsed or how many other appliances switched in between.
    """
    replicated = steps.withColumn(
        "shift", explode(sequence(lit(-_BIN_TOLERANCE), lit(_BIN_TOLERANCE)))
    )
    target_bin = (power_bin(F.abs("step_w")) + col("shift")).alias("bin")
    binned = replicated.select("site_id", "start_ts", "step_w", "shift", target_bin)
    paired = with_previous_row(
        binned, SeriesSpec(["site_id", "bin"], "start_ts"), ["step_w"]
    )
    rise = col("prev_step_w")
    fall = -col("step_w")
    return paired.filter((col("shift") == 0) & (rise > 0) & (fall > 0)).select(
        "site_id",
        col("prev_start_ts").alias("on_ts"),
        col("start_ts").alias("off_ts"),
        ((rise + fall) / 2).alias("power_w"),
    )


def discover_appliances(cycles: DataFrame) -> DataFrame:
    """Return ``typical_w``, ``n_runs`` and ``bins`` for each peak in a site's histogram of cycle power."""
    histogram = cycles.groupBy("site_id", power_bin(col("power_w")).alias("bin")).agg(
        count("*").alias("n_runs"), avg("power_w").alias("mean_w")
    )
    bin_window = Window.partitionBy("site_id").orderBy("bin")
    n_runs = col("n_runs")
    lower_peak = least(
        *[
            F.max(n_runs).over(bin_window.rangeBetween(*bounds))
            for bounds in ((-3, 0), (0, 3))
        ]
    )
    is_local_min = (n_runs < lag(n_runs).over(bin_window)) & (
        n_runs <= lead(n_runs).over(bin_window)
    )
    is_valley = is_local_min & (lower_peak >= greatest(n_runs * 2, lit(_MIN_RUNS)))
    is_after_gap = col("bin") > lag("bin").over(bin_window) + 1
    return (
        histogram.withColumn("starts_level", is_after_gap | is_valley)
        .withColumn("level", count_if("starts_level").over(bin_window))
        .groupBy("site_id", "level")
        .agg(
            F.round(max_by("mean_w", struct("n_runs", "bin")), 3).alias("typical_w"),
            F.sum("n_runs").alias("n_runs"),
            sequence(F.min("bin"), F.max("bin")).alias("bins"),
        )
        .filter(col("n_runs") >= _MIN_RUNS)
        .drop("level")
    )

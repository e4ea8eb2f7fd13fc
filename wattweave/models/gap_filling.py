"""A gap-filling model that learns from fleet data how a gap's energy is distributed over its minutes.

It starts by linearly interpolating power across the gap. The energy counters give the residual: the mean
power that the interpolation misses. A small residual usually indicates a smooth curve that peaks mid-gap,
and a large one a short appliance run that leaves most minutes unaffected. Each minute's share of the
residual is learned from synthetic training gaps created by masking known readings.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    nvl2,
    percentile,
    pmod,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from wattweave.functions.energy import rate_to_watts, watt_minutes_to_kwh
from wattweave.functions.timestamps import (
    SECONDS_PER_MINUTE,
    timestamp_lit,
    seconds_between,
    time_bucket_index,
)
from wattweave.operators.grid import resample
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import merge_points
from wattweave.operators.ranks import value_counts
from wattweave.operators.series import SeriesSpec, with_nearest_values
from wattweave.plans.gaps import meter_minutes
from wattweave.schemas import METER
from wattweave.sources.workspace import materialise

# Inclusive minute ranges of each hour that are masked for evaluation and for training.
HELD_OUT_MINUTES = (20, 29)
TRAINING_MINUTES = (50, 59)

_CASE_KEYS = ["miss_size", "place"]
_MAX_MISS_SIZE = 12
_MAX_SHARE = 3.0


def evaluate_learned_fill(
    meter_writes: DataFrame, held_out_from: datetime
) -> DataFrame:
    """Hold out ten minutes of every hour from ``held_out_from`` onwards and estimate them from the remaining points.

    Returns ``actual_w``, the counter-based ``baseline_w`` and the model's ``predicted_w`` for each held-out minute.
    """

    def is_held_out(ts_col: str) -> Column:
        return _in_minute_range(ts_col, HELD_OUT_MINUTES) & (
            col(ts_col) >= timestamp_lit(held_out_from)
        )

    is_training = _in_minute_range("minute_ts", TRAINING_MINUTES)
    gaps = materialise(
        build_gap_features(
            merge_points(meter_writes, METER), is_training | is_held_out("minute_ts")
        )
    )
    predictions = predict_gap_power(
        gaps.filter(~is_training), fit_residual_shares(gaps.filter(is_training))
    )
    recent_points = merge_points(
        _filter_from_previous_point(
            meter_writes.filter(~is_held_out("ts")), held_out_from
        ),
        METER,
    )
    baseline = meter_minutes(recent_points).filter(
        is_held_out("minute_ts") & isnotnull("watt")
    )
    scored = predictions.join(baseline, ["site_id", "minute_ts"])
    return scored.select(
        "site_id",
        "minute_ts",
        "actual_w",
        col("watt").alias("baseline_w"),
        "predicted_w",
    )


def build_gap_features(points: DataFrame, is_masked: Column) -> DataFrame:
    """Build features for the minutes whose ``minute_ts`` matches ``is_masked``, using only unmasked minutes."""
    net_kwh = col("kwh_total_in") - zeroifnull("kwh_total_out")
    read_at = nvl2("kwh_total_in", "ts", lit(None))
    minutes = resample(
        points,
        METER.keys,
        SECONDS_PER_MINUTE,
        "minute_ts",
        # Integer milliwatts sum exactly, which keeps the predictions deterministic.
        (avg(rint(col("watt") * 1000)) / 1000).alias("watt"),
        avg("watt").alias("actual_w"),
        max_by(net_kwh, read_at).alias("kwh"),
        F.max(read_at).alias("read_at"),
    )
    # Mean power refers to the minute's midpoint, so extrapolate the counter to the same instant.
    to_midpoint_s = SECONDS_PER_MINUTE / 2 - seconds_between("minute_ts", "read_at")
    midpoint_kwh = col("kwh") + watt_minutes_to_kwh(
        col("watt") * to_midpoint_s / SECONDS_PER_MINUTE
    )
    masked_cols = {
        "watt": when(~is_masked, col("watt")),
        "kwh": when(~is_masked, midpoint_kwh),
    }
    masked = minutes.withColumns(masked_cols).drop("read_at")
    with_neighbours = with_nearest_values(
        masked,
        SeriesSpec(METER.keys, "minute_ts"),
        before=list(masked_cols),
        after=list(masked_cols),
    )

    prev_w = col("prev_watt")
    next_w = col("next_watt")
    gap_fraction = seconds_between("prev_watt_at", "minute_ts") / seconds_between(
        "prev_watt_at", "next_watt_at"
    )
    counter_w = rate_to_watts(
        (col("next_kwh") - col("prev_kwh"))
        / seconds_between("prev_kwh_at", "next_kwh_at")
    )
    residual_w = zeroifnull(counter_w - (prev_w + next_w) / 2)
    return with_neighbours.filter(is_masked & isnotnull("actual_w")).select(
        "site_id",
        "minute_ts",
        "actual_w",
        coalesce(
            prev_w + (next_w - prev_w) * gap_fraction, prev_w, next_w, lit(0.0)
        ).alias("line_w"),
        residual_w.alias("miss_w"),
        least(floor(log2(F.abs(residual_w) + 1)), lit(_MAX_MISS_SIZE)).alias(
            "miss_size"
        ),
        floor(F.abs(gap_fraction - 0.5) * 10).alias("place"),
    )


def fit_residual_shares(training_gaps: DataFrame) -> DataFrame:
    """Return the median ``share`` of the residual per bucket of residual size and distance from the gap's midpoint.

    Shares are clipped and rounded to hundredths before counting, so a bucket has a few hundred rows at any scale.
    """
    share = try_divide(col("actual_w") - col("line_w"), "miss_w")
    clipped_share = signum(share) * least(F.abs(share), lit(_MAX_SHARE))
    counts = value_counts(
        training_gaps.withColumn("share", rint(clipped_share * 100) / 100),
        _CASE_KEYS,
        "share",
    )
    return counts.groupBy(*_CASE_KEYS).agg(
        percentile("share", 0.5, col("n")).alias("share")
    )


def predict_gap_power(gaps: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``predicted_w``, falling back to linear interpolation for unseen buckets. There are at most 78 buckets."""
    joined = gaps.join(broadcast(shares), _CASE_KEYS, "left")
    return joined.withColumn(
        "predicted_w", col("line_w") + col("miss_w") * zeroifnull("share")
    )


def _filter_from_previous_point(writes: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the writes needed to compute counter-based minutes from ``cutoff`` onwards."""
    start_times = (
        writes.filter(col("ts") < timestamp_lit(cutoff))
        .groupBy("site_id")
        .agg(F.max("ts").alias("start_ts"))
    )
    joined = lookup_join(writes, materialise(start_times), "site_id", spread_by="seq")
    return joined.filter(isnull("start_ts") | (col("ts") >= col("start_ts")))


def _in_minute_range(ts_col: str, minute_range: tuple[int, int]) -> Column:
    return pmod(time_bucket_index(ts_col, SECONDS_PER_MINUTE), 60).between(
        *minute_range
    )

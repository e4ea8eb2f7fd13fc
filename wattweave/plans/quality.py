"""Data quality checks for the stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    sequence,
    struct,
    try_divide,
    when,
)

from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    day_start,
    floor_time,
    local_day,
    minute_bitmask,
    seconds_between,
    time_bucket_index,
)
from wattweave.operators.grid import densify_days, resample
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import merge_points
from wattweave.operators.runs import summarise_runs
from wattweave.operators.series import (
    SeriesSpec,
    with_nearest_values,
    with_previous_row,
)
from wattweave.plans.energy import first_and_last_counter_aggs
from wattweave.schemas import METER, Measurement
from wattweave.settings import LOCAL_TIME_ZONE
from wattweave.sources.workspace import materialise

# Three times the longest meter reporting interval.
MAX_SILENCE_S = 900


def filter_real_readings(meter_writes: DataFrame) -> DataFrame:
    """Return the writes reported by a meter. Estimates never have an import counter."""
    return meter_writes.filter(isnotnull("kwh_total_in"))


def detect_outages(
    meter_writes: DataFrame, max_gap_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Return gaps longer than ``max_gap_s`` between consecutive real readings, with the energy imported during each.

    Such a gap cannot fit inside a slot of ``max_gap_s``, so only each slot's first and last readings are compared.
    """
    slots = resample(
        filter_real_readings(meter_writes),
        ["site_id"],
        max_gap_s,
        "slot_ts",
        *first_and_last_counter_aggs("kwh_total_in"),
    )
    gaps = with_previous_row(
        slots.drop("slot_ts"),
        SeriesSpec(["site_id"], "first_ts"),
        ["last_ts", "last_kwh"],
    )
    return gaps.select(
        "site_id",
        col("prev_last_ts").alias("start_ts"),
        col("first_ts").alias("end_ts"),
        seconds_between("prev_last_ts", "first_ts").cast("bigint").alias("duration_s"),
        (col("first_kwh") - col("prev_last_kwh")).alias("kwh_in"),
    ).filter(col("duration_s") > max_gap_s)


def detect_outages_with_fill_counts(
    meter_writes: DataFrame, max_gap_s: int = MAX_SILENCE_S
) -> DataFrame:
    """Extend ``detect_outages`` with ``n_filled``, the number of points in each outage that already have a power value."""
    outages = detect_outages(meter_writes, max_gap_s)
    outage_days = outages.withColumn(
        "day",
        explode(
            sequence(
                time_bucket_index("start_ts", SECONDS_PER_DAY),
                time_bucket_index("end_ts", SECONDS_PER_DAY),
            )
        ),
    )
    estimates = (
        meter_writes.filter(isnull("kwh_total_in") & isnotnull("watt"))
        .select("site_id", time_bucket_index("ts", SECONDS_PER_DAY).alias("day"), "ts")
        .distinct()
    )
    is_within_outage = (col("ts") > col("start_ts")) & (col("ts") < col("end_ts"))
    outages_with_estimates = outage_days.join(estimates, ["site_id", "day"], "left")
    return outages_with_estimates.groupBy(*outages.columns).agg(
        count_if(is_within_outage).alias("n_filled")
    )


def compute_daily_coverage(
    meter_writes: DataFrame, solar_writes: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Count the minutes per site and local day that have a real meter reading, a real solar reading, and both.

    Each hour's minutes are encoded as a bitmask, which deduplicates them before the shuffle.
    """
    hourly_masks = (
        meter_writes.unionByName(solar_writes, allowMissingColumns=True)
        .groupBy(
            "site_id",
            local_day("ts", time_zone).alias("local_day"),
            time_bucket_index("ts", SECONDS_PER_HOUR),
        )
        .agg(
            bit_or(nvl2("kwh_total_in", minute_bitmask("ts"), lit(0))).alias("meter"),
            bit_or(nvl2("kwh_total", minute_bitmask("ts"), lit(0))).alias("pv"),
        )
        .withColumn("both", col("meter").bitwiseAND(col("pv")))
    )
    count_aggs = {
        f"{mask_col}_minutes": F.sum(bit_count(mask_col)).cast("int")
        for mask_col in ("meter", "pv", "both")
    }
    daily_counts = hourly_masks.groupBy("site_id", "local_day").agg(
        *[count.alias(name) for name, count in count_aggs.items()]
    )
    day_length_s = seconds_between(
        day_start("local_day", time_zone),
        day_start(date_add("local_day", 1), time_zone),
    )
    return (
        densify_days(daily_counts, ["site_id"])
        .select(
            "site_id",
            "local_day",
            (day_length_s / SECONDS_PER_MINUTE).cast("int").alias("day_minutes"),
            *count_aggs,
        )
        .fillna(0, subset=list(count_aggs))
        .withColumn("meter_share", try_divide("meter_minutes", "day_minutes"))
    )


def counter_drops(points: DataFrame, measurement: Measurement) -> DataFrame:
    """Classify counter decreases as ``glitch`` if the next value recovers, ``reset`` if not, or ``open`` if there is none yet."""
    counters = measurement.counters
    points_with_neighbours = with_nearest_values(
        points, SeriesSpec(measurement.keys), before=counters, after=counters
    )
    drop_structs = []
    for counter in counters:
        prev_kwh = col(f"prev_{counter}")
        current_kwh = col(counter)
        next_kwh = col(f"next_{counter}")
        drop_kind = (
            when(next_kwh >= prev_kwh, "glitch")
            .when(next_kwh < prev_kwh, "reset")
            .otherwise("open")
        )
        drop_struct = struct(
            lit(counter).alias("counter_name"),
            "ts",
            prev_kwh.alias("kwh_before"),
            current_kwh.alias("kwh_after"),
            drop_kind.alias("drop_kind"),
        )
        drop_structs.append(when(current_kwh < prev_kwh, drop_struct))
    return points_with_neighbours.select(
        *measurement.keys, inline(array(*drop_structs))
    ).filter(isnotnull("counter_name"))


def detect_frozen_runs(
    points: DataFrame, min_points: int = 3, min_duration_s: int = 1800
) -> DataFrame:
    """Find runs of identical readings from a stuck meter reader: power is non-zero but the counters do not advance."""
    series = SeriesSpec(METER.keys)
    readings = with_previous_row(
        points.dropna(subset=["watt", "kwh_total_in"]), series, METER.fields
    )
    is_unchanged = equal_null(
        array(*METER.fields), array(*[f"prev_{field}" for field in METER.fields])
    )
    runs = summarise_runs(
        readings.filter(col("watt") != 0),
        series,
        is_unchanged,
        {"end_ts": (F.max, "ts"), "watt": (F.max, "watt")},
        min_rows=min_points,
    )
    long_runs = runs.filter(seconds_between("start_ts", "end_ts") >= min_duration_s)
    return long_runs.select(
        "site_id", "start_ts", "end_ts", col("n_rows").alias("n_points"), "watt"
    )


def overwritten_values(meter_writes: DataFrame) -> DataFrame:
    """Return the meter point fields that have conflicting writes, with their oldest and newest values."""
    has_conflict = greatest(*[F.min(field) < F.max(field) for field in METER.fields])
    conflicting_keys = materialise(
        meter_writes.groupBy("site_id", "ts")
        .agg(has_conflict.alias("differs"))
        .filter("differs")
    )
    field_values = (
        lookup_join(
            meter_writes,
            conflicting_keys,
            "site_id",
            "ts",
            spread_by="seq",
            how="left_semi",
        )
        .distinct()
        .unpivot(["site_id", "ts", "seq"], list(METER.fields), "field_name", "value")
        .filter(isnotnull("value"))
    )
    return (
        field_values.groupBy("site_id", "ts", "field_name")
        .agg(
            F.count("*").alias("n_writes"),
            count_distinct("value").alias("n_values"),
            min_by("value", "seq").alias("oldest_value"),
            max_by("value", "seq").alias("newest_value"),
        )
        .filter(col("n_values") > 1)
    )


def find_stale_estimates(meter_writes: DataFrame) -> DataFrame:
    """Return written-back estimates, with their ``seq``, for minutes that have since received a real reading.

    Few minutes have both kinds of write, so hourly bitmasks identify them first and only their writes are merged.
    """
    is_real = isnotnull("kwh_total_in")
    is_estimate = (col("ts") == floor_time("ts", SECONDS_PER_MINUTE)) & isnull(
        coalesce(*METER.counters)
    )
    writes = meter_writes.withColumns(
        {"hour": time_bucket_index("ts", SECONDS_PER_HOUR), "bit": minute_bitmask("ts")}
    )
    real_mask, estimate_mask = (
        bit_or(when(condition, col("bit"))) for condition in (is_real, is_estimate)
    )
    overlap_hours = (
        writes.groupBy("site_id", "hour")
        .agg(real_mask.bitwiseAND(estimate_mask).alias("both"))
        .filter(col("both") != 0)
    )
    candidate_writes = lookup_join(
        writes,
        materialise(overlap_hours),
        "site_id",
        "hour",
        spread_by="seq",
        how="inner",
    )
    minutes = resample(
        merge_points(
            candidate_writes.filter(col("bit").bitwiseAND(col("both")) != 0), METER
        ),
        ["site_id"],
        SECONDS_PER_MINUTE,
        "minute_ts",
        F.max(when(is_estimate, col("watt"))).alias("estimated_w"),
        count_if(is_real).alias("n_real"),
        avg(when(is_real, col("watt"))).alias("measured_w"),
        F.max(when(is_estimate, col("seq"))).alias("seq"),
    )
    return minutes.filter(
        isnotnull("estimated_w") & (col("n_real") > 0)
    ).withColumnRenamed("minute_ts", "ts")

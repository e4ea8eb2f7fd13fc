"""Resampling and densification on regular grids of time slots and calendar days."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    add_seconds,
    floor_time,
    time_bucket_index,
)
from wattweave.operators.points import last_value
from wattweave.operators.series import SeriesSpec, with_previous_row


def resample(
    points: DataFrame,
    keys: Sequence[str],
    step: int,
    slot_col: str,
    *aggregates: Column,
    counters: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per series and non-empty ``step``-second slot, with the slot start in ``slot_col``.

    The output contains ``aggregates`` and the slot's latest non-null value of each column in ``counters``.
    """
    counter_aggs = [last_value(counter, "ts").alias(counter) for counter in counters]
    return points.groupBy(*keys, floor_time("ts", step).alias(slot_col)).agg(
        *aggregates, *counter_aggs
    )


def split_spans_by_day(spans: DataFrame, step: int) -> DataFrame:
    """Split each span, ``first_slot`` to ``last_slot`` inclusive, into one row per ``utc_day``.

    A device clock reset to 1970 produces a single span with millions of slots. Splitting lets it be
    distributed across tasks before ``explode_slots`` expands it.
    """
    if SECONDS_PER_DAY % step:
        raise ValueError(f"slots of {step} seconds do not fill a day")
    days = sequence(
        time_bucket_index("first_slot", SECONDS_PER_DAY),
        time_bucket_index("last_slot", SECONDS_PER_DAY),
    )
    day_start_s = col("_day") * SECONDS_PER_DAY
    daily_span_cols = {
        "utc_day": date_from_unix_date(col("_day").cast("int")),
        "first_slot": greatest("first_slot", timestamp_seconds(day_start_s)),
        "last_slot": least(
            "last_slot", timestamp_seconds(day_start_s + (SECONDS_PER_DAY - step))
        ),
    }
    return (
        spans.withColumn("_day", explode(days))
        .withColumns(daily_span_cols)
        .drop("_day")
    )


def explode_slots(spans: DataFrame, step: int, slot_col: str) -> DataFrame:
    """Explode each span into one row per slot from ``first_slot`` to ``last_slot``, with the slot start in ``slot_col``."""
    slot_starts = sequence(
        unix_seconds("first_slot"), unix_seconds("last_slot"), lit(step)
    )
    slots = spans.withColumn(slot_col, explode(slot_starts)).withColumn(
        slot_col, timestamp_seconds(slot_col)
    )
    return slots.drop("first_slot", "last_slot")


def densify(
    slots: DataFrame, keys: Sequence[str], step: int, slot_col: str
) -> DataFrame:
    """Add a row of nulls for each slot missing from the ``resample`` output between a series' first and last slot."""
    series = SeriesSpec(keys, slot_col)
    value_cols = [
        name for name in slots.columns if name not in (*series.chunk_keys, slot_col)
    ]
    spans = with_previous_row(slots, series).withColumns(
        {
            "first_slot": coalesce(add_seconds(f"prev_{slot_col}", step), slot_col),
            "last_slot": col(slot_col),
        }
    )
    dense = explode_slots(series.split(split_spans_by_day(spans, step)), step, "_slot")
    is_original = col("_slot") == col(slot_col)
    return dense.select(
        *keys,
        col("_slot").alias(slot_col),
        *[when(is_original, col(name)).alias(name) for name in value_cols],
    )


def outer_join_frames(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that each have one row per key and disjoint value columns.

    Using a union and one aggregation makes the join null-safe. It needs a single shuffle for any number
    of inputs, and none if they are already co-partitioned.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def daily_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by ``local_day``, for DataFrames with one row per series and day."""
    return Window.partitionBy(*keys).orderBy("local_day")


def densify_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each ``local_day`` missing between a series' first and last day."""
    value_cols = [name for name in daily.columns if name not in (*keys, "local_day")]
    span_end = coalesce(
        date_sub(lead("local_day").over(daily_window(keys)), 1), "local_day"
    )
    offsets = sequence(lit(0), date_diff("_until", "local_day"))
    days = daily.withColumn("_until", span_end).withColumn("_offset", explode(offsets))
    is_original = col("_offset") == 0
    return days.select(
        *keys,
        date_add("local_day", "_offset").alias("local_day"),
        *[when(is_original, col(name)).alias(name) for name in value_cols],
    )


def next_day_value(column: str, keys: Sequence[str]) -> Column:
    """Return the value of ``column`` on the next calendar day, or null if that day has no row."""
    is_consecutive = (
        date_diff(lead("local_day").over(daily_window(keys)), "local_day") == 1
    )
    return when(is_consecutive, lead(column).over(daily_window(keys)))


def drop_last_day(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each series' last day, which is usually incomplete."""
    with_next_day = daily.withColumn(
        "_next_day", lead("local_day").over(daily_window(keys))
    )
    return with_next_day.filter(isnotnull("_next_day")).drop("_next_day")

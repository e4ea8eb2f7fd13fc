"""Streaming gap estimates, emitted when a gap closes and updated on late-arriving readings.

A gap can be of any length, so a reading can change estimates far away in time. Its effect is bounded
by an *anchor*: a day on which two adjacent points both have all counters. An anchor yields derived power
on its own, so no earlier estimate depends on data after it. A small day index finds the range to recompute.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from wattweave.functions.timestamps import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    day_start,
    time_bucket_index,
    utc_date,
)
from wattweave.operators.grid import explode_slots
from wattweave.operators.joins import lookup_join
from wattweave.operators.points import merge_by_day
from wattweave.operators.series import next_value, previous_value
from wattweave.plans.gaps import compute_estimated_spans
from wattweave.schemas import METER
from wattweave.sources.tables import UpsertTable
from wattweave.sources.workspace import materialise
from wattweave.streaming.base import LiveTable
from wattweave.streaming.views import SlotView

_SITE_DAY_KEYS = ["site_id", "day"]


class _DayIndex(SlotView):
    """Index of each site's UTC days with data, flagging whether both counters were read and whether it is a known anchor.

    A missed anchor only widens the recomputed range, so there is no need to merge the writes to detect every one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            METER,
            SECONDS_PER_DAY,
            "day",
            "day date, has_counters boolean, is_anchor boolean",
        )

    def slot(self, offset: Column | int = 0) -> Column:
        return date_add(utc_date("ts"), offset)

    def start_of(self, slot: Column) -> Column:
        return day_start(slot, "UTC")

    def summarise(self, writes: DataFrame) -> DataFrame:
        has_import, has_export = (isnotnull(counter) for counter in METER.counters)
        hourly_flags = writes.groupBy(
            "site_id",
            self.slot().alias("day"),
            time_bucket_index("ts", SECONDS_PER_HOUR),
        ).agg(
            (bool_or(has_import) & bool_or(has_export)).alias("has_counters"),
            (bool_and(has_import & has_export) & (F.min("ts") < F.max("ts"))).alias(
                "is_anchor"
            ),
        )
        return hourly_flags.groupBy(*_SITE_DAY_KEYS).agg(
            *[bool_or(flag).alias(flag) for flag in ("has_counters", "is_anchor")]
        )


class GapEstimates(LiveTable):
    """Per-minute gap estimates for every meter, kept consistent with a batch run over all readings so far.

    All minutes of a gap have the same power, so the table stores one row per gap and day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self._index = _DayIndex(spark, f"{path}/days")
        schema = (
            "site_id bigint, first_slot timestamp, last_slot timestamp, watt double"
        )
        self._table = UpsertTable(
            spark, f"{path}/table", schema, ["site_id", "first_slot"], "first_slot"
        )

    def apply(self, batch: DataFrame, revision: int) -> None:
        self._index.apply(batch, revision)
        write_log, day = self._index.writes, col("day")
        index_table = self._index.table
        recompute_days = materialise(
            find_days_to_recompute(
                index_table.read(index_table.log.read_keys_of(batch)), batch
            )
        )
        writes = write_log.read_days_of(recompute_days, day).withColumn(
            "day", utc_date("ts")
        )
        required_writes = lookup_join(
            writes, recompute_days, *_SITE_DAY_KEYS, spread_by="seq", how="inner"
        )
        points = merge_by_day(required_writes, replace(METER, tags=("stretch",)))
        estimates = compute_estimated_spans(points, ["site_id", "stretch"])

        stale_days = recompute_days.select(
            "site_id", explode(sequence("rewrite_from", "day")).alias("day")
        )
        stored_estimates = self._table.read(
            self._table.log.read_days_of(stale_days, day), before=revision
        )
        stale_spans, updated_spans = (
            spans.withColumn("day", utc_date("first_slot")).join(
                stale_days, _SITE_DAY_KEYS, "left_semi"
            )
            for spans in (stored_estimates, estimates)
        )
        self._table.replace(stale_spans, updated_spans, revision)

    def read(self) -> DataFrame:
        return explode_slots(
            self._table.read_by_day(), SECONDS_PER_MINUTE, "minute_ts"
        ).select("site_id", "minute_ts", "watt")

    def compact(self) -> None:
        self._index.compact()
        self._table.compact()


def find_days_to_recompute(day_index: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the days whose points must be read after ``batch``, with ``stretch`` numbering each contiguous run.

    Estimates are stale from the anchor before a day in the batch through the next day that has points.
    Stale days have ``rewrite_from`` set, which also covers the empty days before them. Recomputing them
    also requires the preceding day and the following days up to the next anchor.
    """
    batch_days = batch.select(
        "site_id", utc_date("ts").alias("day"), lit(True).alias("touched")
    ).distinct()
    days = (
        day_index.join(batch_days, "site_id", "left_semi")
        .join(batch_days, _SITE_DAY_KEYS, "left")
        .fillna(False)
    )
    site_window = Window.partitionBy("site_id").orderBy("day")

    def is_flagged_before_anchor(
        flag: str, find_value: Callable[[str, WindowSpec], Column]
    ) -> Column:
        """Check whether a flagged day occurs at or before the first anchor in the direction ``find_value`` searches."""
        return find_value(f"if({flag} or is_anchor, {flag}, null)", site_window)

    def any_of(*conditions: Column) -> Column:
        return greatest(*conditions, lit(False))

    can_estimate = bool_or("has_counters").over(Window.partitionBy("site_id"))
    is_stale = any_of(
        col("touched"),
        lag("touched").over(site_window),
        is_flagged_before_anchor("touched", next_value),
    )
    is_needed = any_of(
        col("stale"),
        lead("stale").over(site_window),
        is_flagged_before_anchor("stale", previous_value),
    )
    flagged_days = days.withColumn("stale", is_stale & can_estimate).withColumn(
        "needed", is_needed
    )
    rewrite_start = coalesce(date_add(lag("day").over(site_window), 1), "day")
    numbered_days = flagged_days.withColumns(
        {
            "stretch": count_if(~col("needed")).over(site_window),
            "rewrite_from": when(col("stale"), rewrite_start),
        }
    )
    return numbered_days.filter("needed").select(
        *_SITE_DAY_KEYS, "stretch", "rewrite_from"
    )

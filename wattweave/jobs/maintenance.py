"""Store maintenance jobs: compaction, downsampling, estimate retraction and series sketches."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit

from wattweave.functions.timestamps import to_utc
from wattweave.operators.points import merge_points
from wattweave.plans.catalog import build_daily_series_sketches
from wattweave.plans.quality import find_stale_estimates
from wattweave.schemas import METER, Measurement
from wattweave.sources.editions import SnapshotStore
from wattweave.sources.point_table import PointTable
from wattweave.sources.store import Store
from wattweave.sources.tables import LogTable
from wattweave.sources.workspace import materialise

RETENTION = timedelta(days=7)


def compact(
    spark: SparkSession, writes: Mapping[Measurement, DataFrame], output_dir: str
) -> Store:
    """Compact write logs into a store snapshot with one row per point.

    The logs are never modified, so an interrupted run loses no data.
    """

    def write_snapshot(root: str) -> None:
        for measurement, df in writes.items():
            Store(spark, root).table(measurement).load_compacted(df)

    return Store(spark, SnapshotStore(spark, output_dir).publish(write_snapshot).path)


def compact_store(store: Store, output_dir: str) -> Store:
    """Publish a replacement snapshot of every table in a store, without overwritten, deleted or expired rows."""
    snapshot = SnapshotStore(store.spark, output_dir).publish(
        lambda root: store.compact_into(Store(store.spark, root))
    )
    return Store(store.spark, snapshot.path)


def downsample_expired_readings(
    spark: SparkSession,
    table_path: str,
    run_time: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Downsample a meter table to one point per minute for UTC days entirely older than ``retention``.

    Each minute keeps its mean power and earliest counters, so daily counter-based energy is unchanged. Late-arriving
    readings are merged into their minute by the next run. Returns all points with their source count in ``n_points``.
    """
    table = PointTable(spark, table_path, METER)
    table.expire((to_utc(run_time) - retention).date())
    return merge_points(
        table.writes(), METER, coalesce(F.max("n_points"), lit(1)).alias("n_points")
    ).drop("seq")


def retract_stale_estimates(spark: SparkSession, table_path: str) -> DataFrame:
    """Delete and return the estimates in a meter table that were superseded by late-arriving readings."""
    table = PointTable(spark, table_path, METER)
    writes = table.writes()
    stale_estimates = materialise(find_stale_estimates(writes))
    table.delete(
        stale_estimates, job="retract", read_from=writes.filter(isnull("kwh_total_in"))
    )
    return stale_estimates.drop("seq")


def record_series_sketches(
    spark: SparkSession, writes: Mapping[Measurement, DataFrame], table_path: str
) -> DataFrame:
    """Append daily sketches of the series in ``writes`` to ``table_path`` and return all stored sketches.

    Sketches are mergeable, so each run needs only the new writes and reruns do not double count.
    """
    table = LogTable(spark, table_path, "day date, sketch binary", "day")
    table.append(
        build_daily_series_sketches(writes).withColumnRenamed("utc_day", "day")
    )
    return table.read().withColumnRenamed("day", "utc_day")

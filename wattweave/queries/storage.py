"""Queries for store maintenance, the catalogue and exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattweave.functions.timestamps import utc_date
from wattweave.ingest.tagged_points import check_writes, field_writes, merge_fields
from wattweave.jobs import exports, maintenance
from wattweave.jobs.report import ReportRequest, cached_extract
from wattweave.jobs.rollup import HourlyRollup
from wattweave.operators import points
from wattweave.plans import catalog
from wattweave.queries.dataset import HISTORY_START, RUN_TIME, Dataset
from wattweave.schemas import METER, PLUG, SOLAR
from wattweave.sources.line_protocol import BATCH_SIZE, read_lines
from wattweave.sources.workspace import new_folder


def compact_meter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the meter write log to one row per point, partitioned by day, and read it back."""
    store = maintenance.compact(
        spark,
        {METER: Dataset(spark, data_dir).writes(METER)},
        new_folder(spark, "compacted"),
    )
    day = utc_date("ts").alias("utc_day")
    last_seq = col("seq").alias("last_seq")
    return store.meter.points().select("site_id", "ts", day, *METER.fields, last_seq)


def retract_stale_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete estimates superseded by late-arriving readings from a copy of the meter table."""
    return maintenance.retract_stale_estimates(
        spark, Dataset(spark, data_dir).stored_copy(METER)
    )


def expire_raw_readings(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Downsample readings older than a week to one per minute in a copy of the meter table, and read it back."""
    return maintenance.downsample_expired_readings(
        spark, Dataset(spark, data_dir).stored_copy(METER), run_time
    )


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Incrementally refresh an empty hourly meter rollup in ``n_deliveries`` batches, and read it back."""
    rollup = HourlyRollup(spark, new_folder(spark, "rollup"))
    rollup.refresh(Dataset(spark, data_dir).writes(METER), n_deliveries)
    return rollup.read()


def union_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union meter and plug points in long format, with one row per field."""
    dataset = Dataset(spark, data_dir)
    unpivoted = points.union_points(
        {measurement: dataset.points(measurement) for measurement in (METER, PLUG)}
    )
    return unpivoted.select(
        "measurement", *PLUG.keys, "ts", "field_name", "field_value"
    )


def measurement_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each measurement in the tagged points, with series counts and ranges."""
    writes = field_writes(check_writes(Dataset(spark, data_dir).table("point_writes")))
    return catalog.measurement_catalog(merge_fields(writes))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per day and trailing week from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    writes = {measurement: dataset.writes(measurement) for measurement in (METER, PLUG)}
    return catalog.estimate_active_series(
        maintenance.record_series_sketches(spark, writes, new_folder(spark, "sketches"))
    )


def export_line_protocol(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, gzip: bool = True
) -> DataFrame:
    """Export all points as line protocol batches, gzip-compressed by default, and read the lines back."""
    dataset = Dataset(spark, data_dir)
    path = new_folder(spark, "lines")
    exports.export_lines(
        {measurement: dataset.writes(measurement) for measurement in (METER, PLUG)},
        path,
        batch_size,
        gzip=gzip,
    )
    return read_lines(spark, path)


def export_meter_range(
    spark: SparkSession,
    data_dir: str,
    after: datetime = datetime(2024, 10, 26, tzinfo=UTC),
    before: datetime = datetime(2024, 10, 29, tzinfo=UTC),
) -> DataFrame:
    """Export a time range of meter points for spreadsheets, by default the days around the autumn DST transition."""
    writes = Dataset(spark, data_dir).writes(METER)
    return exports.export_meter_range(
        writes, new_folder(spark, "export"), after, before
    )


def cached_pv_extract(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    cache: str | None = None,
) -> DataFrame:
    """Cache the report's solar points as TSV with a three-hour TTL, and read them back with a second request."""
    writes = Dataset(spark, data_dir).writes(SOLAR)
    cache_dir = cache or new_folder(spark, "extract")
    request = ReportRequest(run_time, after=HISTORY_START, source=data_dir)
    cached_extract(writes, SOLAR, cache_dir, request, as_text=True)
    return cached_extract(writes, SOLAR, cache_dir, request, as_text=True).drop("seq")

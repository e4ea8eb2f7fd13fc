"""The telemetry store: one table per measurement, points with arbitrary tags and fields, and rejected records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    nvl2,
    sha1,
    struct,
    when,
)

from wattweave.functions.timestamps import utc_date
from wattweave.operators.chunks import aggregate_in_chunks, keys_span_files
from wattweave.operators.points import union_measurements
from wattweave.schemas import FIELD_KEYS, METER, PLUG, TABLE_SCHEMAS, Measurement
from wattweave.session import run_concurrently
from wattweave.sources import files
from wattweave.sources.point_table import PointTable
from wattweave.sources.tables import (
    LogTable,
    SharedLog,
    append_partitioned,
    empty_dataframe,
)

QUARANTINE_SCHEMA = "seq bigint, measurement string, reason string, topic string, payload string, received_at timestamp"
_RETRY_SCHEMA = "seq bigint, reason string, received_at timestamp, retried_at timestamp"
_WRITE_SCHEMA = f"{TABLE_SCHEMAS['point_writes']}, reason string"
_REJECTED_LINE_SCHEMA = (
    "file_name string, reason string, line_text string, rejected_at timestamp"
)


class Store:
    """The telemetry tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.meter, self.plug = self.table(METER), self.table(PLUG)
        self.fields = FieldTable(spark, f"{root}/fields")
        self.rejected_writes = LogTable(
            spark, f"{root}/rejected", _WRITE_SCHEMA, "received_at"
        )
        self.rejected_lines = LogTable(
            spark, f"{root}/rejected_lines", _REJECTED_LINE_SCHEMA, "rejected_at"
        )
        self._quarantine = SharedLog(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, "received_at"
        )
        self._retries = SharedLog(
            spark, f"{root}/retries", _RETRY_SCHEMA, "received_at"
        )

    @property
    def tables(self) -> tuple[PointTable, ...]:
        """The meter and plug tables."""
        return (self.meter, self.plug)

    def table(self, measurement: Measurement) -> PointTable:
        """Return the table for a measurement."""
        return PointTable(self.spark, f"{self.root}/{measurement.name}", measurement)

    def measurements(self) -> list[Measurement]:
        """Return the meter and plug measurements, plus any that other routes have registered in this store."""
        registry_dir = f"{self.root}/measurements"
        definitions = (
            files.read_text(self.spark, f"{registry_dir}/{name}")
            for name in files.list_names(self.spark, registry_dir)
        )
        return [METER, PLUG, *map(Measurement.from_json, definitions)]

    def upsert(
        self,
        writes: Mapping[Measurement, DataFrame],
        job: str = "ingest",
        clustered: bool = False,
    ) -> None:
        """Upsert the writes of several measurements. Set ``clustered`` if they are already clustered by day."""
        for measurement in writes:
            self._declare(measurement)
        upserts = [
            partial(self.table(measurement).upsert, df, job, clustered=clustered)
            for measurement, df in writes.items()
        ]
        run_concurrently(self.spark, *upserts)

    def writes(self) -> dict[Measurement, DataFrame]:
        """Return the active writes of each measurement."""
        return {
            measurement: self.table(measurement).writes()
            for measurement in self.measurements()
        }

    def points(self) -> DataFrame:
        """Return the points of all measurements as one DataFrame."""
        return union_measurements(
            {
                measurement: self.table(measurement).points()
                for measurement in self.measurements()
            }
        )

    def quarantine(self, messages: DataFrame, job: str = "ingest") -> None:
        """Append rejected messages and their rejection reasons to the quarantine table."""
        self._quarantine.of(job).append(messages)

    def revise_reasons(self, messages: DataFrame, job: str) -> None:
        """Update the ``reason`` of quarantined messages. A null reason releases the message from quarantine."""
        self._retries.of(job).append(
            messages.withColumn("retried_at", current_timestamp())
        )

    def refused(self) -> DataFrame:
        """Return the quarantined messages with their latest reason, deduplicated by ``seq``."""
        latest_retries = (
            self._retries.read()
            .groupBy("seq")
            .agg(max_by(struct("reason"), "retried_at").alias("retry"))
        )
        messages = (
            self._quarantine.read()
            .dropDuplicates(["seq"])
            .join(latest_retries, "seq", "left")
        )
        updated_df = messages.withColumn(
            "reason", nvl2("retry", "retry.reason", "reason")
        ).drop("retry")
        return updated_df.filter(isnotnull("reason"))

    def compact_into(self, target: "Store") -> None:
        """Compact the current state of every table into the empty store ``target``."""
        for measurement in self.measurements():
            target._declare(measurement)
        run_concurrently(
            self.spark,
            *[
                partial(self.table(measurement).compact_into, target.table(measurement))
                for measurement in self.measurements()
            ],
            lambda: target.fields.append(self.fields.newest(), "compact"),
            lambda: target.quarantine(self.refused(), "compact"),
            lambda: target.rejected_writes.append(self.rejected_writes.read()),
            lambda: target.rejected_lines.append(self.rejected_lines.read()),
        )

    def _declare(self, measurement: Measurement) -> None:
        path = f"{self.root}/measurements/{measurement.name}.json"
        if measurement not in (METER, PLUG) and not files.is_file(self.spark, path):
            files.write_text(self.spark, path, measurement.to_json())


class FieldTable:
    """Point writes in long format, one row per field, so that new tags and fields need no schema change.

    Each job writes to its own directory, partitioned by measurement.
    """

    _SCHEMA = (
        "seq bigint, site_id bigint, measurement string, tag_text string, ts timestamp, "
        "field_name string, field_value double, folder string"
    )
    # Suffix for directories in which each file is already deduplicated by point and field.
    _MERGED = ".merged"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def append(self, writes: DataFrame, job: str, merged: bool = False) -> None:
        """Append writes. Set ``merged`` if they are unique per point and field and evenly partitioned."""
        df = writes.select(
            "seq",
            *FIELD_KEYS,
            "field_value",
            _safe_folder_name(col("measurement")).alias("folder"),
        )
        dir_name = job + self._MERGED if merged else job
        append_partitioned(df, f"{self.path}/{dir_name}", "folder", clustered=merged)

    def unseen(self, writes: DataFrame) -> DataFrame:
        """Return the writes that are not already stored."""
        if not self._folders():
            return writes
        # Duplicates have the same seq, so a range filter lets the scan skip the files of earlier uploads.
        min_seq, max_seq = writes.agg(F.min("seq"), F.max("seq")).first()
        existing_keys = (
            self.writes()
            .filter(col("seq").between(min_seq, max_seq))
            .select("seq", *FIELD_KEYS)
        )
        return writes.distinct().join(
            existing_keys.distinct(), existing_keys.columns, "left_anti"
        )

    def writes(self, measurement: str | None = None) -> DataFrame:
        """Return all writes, or use partition pruning to read only those of ``measurement``."""
        stored_df = self._read(self._folders())
        if measurement is None:
            return stored_df
        measurement_lit = lit(measurement)
        return stored_df.filter(
            (col("folder") == _safe_folder_name(measurement_lit))
            & (col("measurement") == measurement_lit)
        )

    def newest(self) -> DataFrame:
        """Return the latest write per point and field. Skip aggregation if all files are merged and cannot overlap."""
        job_dirs = self._folders()
        chunk_keys = ["utc_day", "site_id", "measurement"]
        writes = self._read(job_dirs).withColumn("utc_day", utc_date("ts"))
        if not all(
            job_dir.endswith(self._MERGED) for job_dir in job_dirs
        ) or keys_span_files(writes, chunk_keys):
            latest_aggs = max_by("field_value", "seq").alias("field_value"), F.max(
                "seq"
            ).alias("seq")
            writes = aggregate_in_chunks(
                writes,
                chunk_keys,
                lambda df: df.groupBy(*FIELD_KEYS, "utc_day").agg(*latest_aggs),
            )
        return writes.select(*FIELD_KEYS, "field_value", "seq")

    def _read(self, job_dirs: list[str]) -> DataFrame:
        stored_df = empty_dataframe(self.spark, self._SCHEMA)
        for job_dir in job_dirs:
            stored_df = stored_df.union(
                self.spark.read.schema(self._SCHEMA).parquet(job_dir)
            )
        return stored_df

    def _folders(self) -> list[str]:
        job_dirs = (
            f"{self.path}/{job}" for job in files.list_names(self.spark, self.path)
        )
        return [
            job_dir for job_dir in job_dirs if files.list_names(self.spark, job_dir)
        ]


def _safe_folder_name(measurement: Column) -> Column:
    """Return the sender-supplied measurement name, hashed if a file system might reject or case-fold it."""
    return when(measurement.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), measurement).otherwise(
        sha1(measurement)
    )

"""Append-only Parquet tables.

Plain Parquet has no atomic updates, so these tables append every change and merge on read.
A job that fails partway through loses no data, and rerunning it is idempotent.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    equal_null,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from wattweave.functions.timestamps import day_start, utc_date
from wattweave.operators.chunks import aggregate_in_chunks
from wattweave.sources import files
from wattweave.sources.rewrites import (
    DAY_PARTITION_PREFIX,
    RewriteLog,
    RewrittenPartition,
)
from wattweave.sources.workspace import COMPACT_PARQUET_OPTIONS

# Small pages allow fine-grained page skipping during scans.
_PARQUET_OPTIONS = {**COMPACT_PARQUET_OPTIONS, "parquet.page.row.count.limit": "1000"}
_N_WRITE_BUCKETS = 8
# Maximum number of keys per day in a pushed-down IN filter. Above this, the key filter is omitted.
_MAX_LISTED_KEYS = 2000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so that joins with it are optimised away."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def append_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_by: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Append rows to a partitioned table, sorting each file by ``sort_by``. Empty input writes no files.

    Spark splits skewed partitions by compressed size, which stays small for heavily duplicated data. Each
    partition is therefore also salted into a few buckets, which are coalesced again if they are small. Set
    ``clustered`` to skip the shuffle when tasks are already balanced and each covers few table partitions.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % _N_WRITE_BUCKETS).hint(
        "rebalance", partition_col, "_lane"
    )
    sorted_df = (df if clustered else salted_df.drop("_lane")).sortWithinPartitions(
        partition_col, *sort_by
    )
    writer = (
        sorted_df.write.options(**_PARQUET_OPTIONS)
        .partitionBy(partition_col)
        .mode("append")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )


def find_affected_days(
    df: DataFrame, day: Column, stored_days: Iterable[date]
) -> set[date]:
    """Return the ``stored_days`` that occur in ``df``. The result stays bounded even if device clocks are wrong."""
    stored_days = list(stored_days)
    return (
        {
            row[0]
            for row in df.filter(_is_in_days(day, stored_days))
            .select(day)
            .distinct()
            .collect()
        }
        if stored_days
        else set()
    )


class LogTable:
    """An append-only table partitioned by the UTC day of its ``time`` column.

    If ``key`` is set, files are sorted by key and then by time, so that key lookups can skip unrelated data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.time = time
        self.key = key
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self.rewrites = RewriteLog(spark, f"{path}/rewritten")

    @property
    def columns(self) -> list[str]:
        """The column names of the declared schema."""
        return self._fields.fieldNames()

    @property
    def day(self) -> Column:
        """The partition expression: the time column itself if it is a date, otherwise its UTC date."""
        return col(self.time) if self._has_dates else utc_date(self.time)

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows, ignoring columns outside the schema. Set ``clustered`` if already clustered by day."""
        self._write(df, self.path, clustered)

    def rewrite(self, df: DataFrame, read_from: DataFrame) -> None:
        """Atomically replace all input files of ``read_from`` with ``df``."""
        self.rewrites.publish(partial(self._write, df), read_from.inputFiles())

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions appended to since their last rewrite, applying ``compact_fn`` to their rows."""
        rewrites_by_day = self.rewrites.days()
        stored_df = self.read(
            day
            for day in self._appended_days()
            if self._appended(day, rewrites_by_day.get(day))
        )
        self.rewrite(compact_fn(stored_df), stored_df)

    def days(self) -> list[date]:
        """Return the days that may contain rows, in ascending order."""
        return sorted({*self._appended_days(), *self.rewrites.days()})

    def read(
        self, days: Iterable[date] | None = None, rewritten_by: RewriteLog | None = None
    ) -> DataFrame:
        """Read the table, skipping files replaced by another table's rewrite log ``rewritten_by``.

        If ``days`` is given, other partitions are pruned before their files are listed.
        """
        own_rewrites = self.rewrites.days()
        appended_days = set(self._appended_days())
        superseding_rewrites = rewritten_by.days() if rewritten_by else own_rewrites
        paths = []
        for day in sorted(
            appended_days | own_rewrites.keys() if days is None else days
        ):
            paths += (
                self._appended(day, superseding_rewrites.get(day))
                if day in appended_days
                else []
            )
            paths += (
                [own_rewrites[day].folder]
                if day in own_rewrites and own_rewrites[day].folder
                else []
            )
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        return (
            self.spark.read.schema(self._fields)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read_around(
        self, lookup_df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Return a superset of the rows that match a ``lookup_df`` row's key and its [``start``, ``end``) time range.

        Up to two predicates are pushed down per stored day. One covers the time ranges requested by many keys, usually
        the last few minutes. The other covers the remaining ranges and lists their few keys, such as late senders.
        """
        stored_days = self.days()
        scan_ranges = (
            self._boxes(lookup_df, start, end, stored_days) if stored_days else []
        )
        return self.read({scan_range.day for scan_range in scan_ranges}).filter(
            _any_of([self._inside(scan_range) for scan_range in scan_ranges])
        )

    def read_days_of(self, lookup_df: DataFrame, day: Column) -> DataFrame:
        """Apply ``read_around`` to whole UTC days."""
        return self.read_around(
            lookup_df, day_start(day, "UTC"), day_start(date_add(day, 1), "UTC")
        )

    def read_keys_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key appears in ``lookup_df``, across all days."""
        keys = [
            row[0]
            for row in lookup_df.select(self.key)
            .distinct()
            .limit(_MAX_LISTED_KEYS + 1)
            .collect()
        ]
        return self.read().filter(self._has_key(keys))

    @property
    def _has_dates(self) -> bool:
        return self._fields[self.time].dataType.typeName() == "date"

    def _write(self, df: DataFrame, path: str, clustered: bool = False) -> None:
        sort_by = [self.key, self.time] if self.key else []
        append_partitioned(
            df.select(*self.columns, self.day.alias("utc_day")),
            path,
            "utc_day",
            sort_by,
            clustered,
        )

    def _appended_days(self) -> list[date]:
        names = files.list_names(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix(DAY_PARTITION_PREFIX))
            for name in names
            if name.startswith(DAY_PARTITION_PREFIX)
        ]

    def _appended(self, day: date, rewrite: RewrittenPartition | None) -> list[str]:
        """Return a day's partition directory or, if it was rewritten, the files in it that were not replaced."""
        partition_dir = f"{self.path}/{DAY_PARTITION_PREFIX}{day.isoformat()}"
        if rewrite is None:
            return [partition_dir]
        return [
            f"{partition_dir}/{name}"
            for name in files.list_names(self.spark, partition_dir)
            if name not in rewrite.replaced
        ]

    def _boxes(
        self, lookup_df: DataFrame, start: Column, end: Column, stored_days: list[date]
    ) -> list[Row]:
        first_micros = unix_micros(start)
        last_micros = unix_micros(end) - 1
        requested_df = lookup_df.select(
            col(self.key).alias("key"),
            first_micros.alias("first"),
            last_micros.alias("last"),
        ).distinct()
        key_rank = row_number().over(Window.partitionBy("first", "last").orderBy("key"))
        capped_df = requested_df.withColumn("number", key_rank).filter(
            col("number") <= _MAX_LISTED_KEYS // 2
        )
        ranges_df = capped_df.groupBy("first", "last").agg(
            collect_list("key").alias("keys")
        )
        epoch_days = sequence(
            *[floor(col(bound) / 86_400e6).cast("int") for bound in ("first", "last")]
        )
        daily_ranges_df = ranges_df.withColumn("day", explode(epoch_days)).withColumn(
            "day", date_from_unix_date("day")
        )
        at_key_limit = size("keys") == _MAX_LISTED_KEYS // 2
        selective_keys = array_distinct(
            flatten(collect_list(when(~at_key_limit, col("keys"))))
        )
        keys = F.slice(selective_keys, 1, _MAX_LISTED_KEYS + 1)
        grouped_ranges = daily_ranges_df.filter(
            _is_in_days(col("day"), stored_days)
        ).groupBy("day", at_key_limit.alias("is_crowded"))
        return grouped_ranges.agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            keys.alias("keys"),
        ).collect()

    def _inside(self, scan_range: Row) -> Column:
        if self._has_dates:
            time_filter = col(self.time) == scan_range.day
        else:
            time_filter = col(self.time).between(
                *(
                    timestamp_micros(lit(bound))
                    for bound in (scan_range.first, scan_range.last)
                )
            )
        return (
            time_filter
            if scan_range.is_crowded
            else time_filter & self._has_key(scan_range.keys)
        )

    def _has_key(self, keys: list) -> Column:
        return col(self.key).isin(keys) if len(keys) <= _MAX_LISTED_KEYS else lit(True)


class SharedLog:
    """An append-only log with multiple writers.

    Concurrent appends to one directory are unsafe because they share its temporary files. Each job
    therefore writes to its own subdirectory, so a repair can run alongside ingestion.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        rewritten_by: RewriteLog | None = None,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._time = time
        self._rewritten_by = rewritten_by
        self._key = key

    def of(self, job: str) -> LogTable:
        """Return the log table that ``job`` writes to."""
        return LogTable(
            self._spark, f"{self._path}/{job}", self._schema, self._time, self._key
        )

    def days(self) -> set[date]:
        """Return the day partitions written by any job."""
        return {day for log in self._logs() for day in log.days()}

    def read(self, day_filter: Callable[[date], bool] | None = None) -> DataFrame:
        """Union the rows of all jobs, optionally limited to the UTC days that match ``day_filter``."""
        dfs = [
            log.read(
                filter(day_filter, log.days()) if day_filter else None,
                self._rewritten_by,
            )
            for log in self._logs()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self._spark, self._schema)
        )

    def _logs(self) -> list[LogTable]:
        return [self.of(job) for job in files.list_names(self._spark, self._path)]


class UpsertTable:
    """A merge-on-read table with one current row per key, taken from the change with the highest revision.

    Files are sorted by the first key column. Reading individual days is only correct if ``time`` is a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        self.keys = list(keys)
        self.log = LogTable(
            spark, path, f"{schema}, revision bigint, withdrawn boolean", time, keys[0]
        )
        self.columns = self.log.columns[:-2]

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Insert or update rows by key at the given ``revision``."""
        self._record(df.withColumn("withdrawn", lit(False)), revision)

    def replace(
        self, existing_df: DataFrame, replacement_df: DataFrame, revision: int
    ) -> None:
        """Replace ``existing_df`` with ``replacement_df``, writing only changed rows and tombstones for removed keys."""
        value_struct = struct(*[name for name in self.columns if name not in self.keys])
        old_df = existing_df.select(*self.keys, value_struct.alias("old"))
        new_df = replacement_df.select(*self.keys, value_struct.alias("new"))
        changes = new_df.join(old_df, self.keys, "full").filter(
            ~equal_null("new", "old")
        )
        self._record(
            changes.select(*self.keys, "new.*", isnull("new").alias("withdrawn")),
            revision,
        )

    def read(
        self, changes: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were just before revision ``before``.

        ``changes`` is an optional subset of ``log`` to use instead of the full log.
        """
        changes = self.log.read() if changes is None else changes
        if before is not None:
            changes = changes.filter(col("revision") < before)
        return self._latest(changes).filter(~col("withdrawn")).select(*self.columns)

    def read_by_day(self) -> DataFrame:
        """Return the current rows of a large table using tasks of bounded size. ``time`` must be a key column."""
        changes = self.log.read().withColumn("_day", self.log.day)
        latest_df = aggregate_in_chunks(
            changes, ["_day", self.keys[0]], lambda df: self._latest(df, "_day")
        )
        return latest_df.filter(~col("withdrawn")).select(*self.columns)

    def compact(self) -> None:
        """Drop superseded changes, except those replaced by the last revision, which a restart may replay."""

        def drop_superseded(changes: DataFrame) -> DataFrame:
            is_last_revision = col("revision") == lit(
                changes.agg(F.max("revision")).first()[0]
            )
            return self._latest(
                changes.withColumn("is_last", is_last_revision), "is_last"
            )

        self.log.compact(drop_superseded)

    def _latest(self, changes: DataFrame, *extra_keys: str) -> DataFrame:
        value_cols = [name for name in self.log.columns if name not in self.keys]
        return changes.groupBy(*self.keys, *extra_keys).agg(
            *[max_by(name, "revision").alias(name) for name in value_cols]
        )

    def _record(self, changes: DataFrame, revision: int) -> None:
        self.log.append(changes.withColumn("revision", lit(revision).cast("bigint")))


def _is_in_days(day: Column, days: Iterable[date]) -> Column:
    """Test whether ``day`` is in ``days``, which are passed as one string to avoid a JVM call per date."""
    return array_contains(
        split(lit(",".join(map(str, days))), ",").cast("array<date>"), day
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since a long chain would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])

"""Merge-on-read storage for a single measurement."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit

from wattweave.functions.timestamps import to_utc, timestamp_lit, utc_date
from wattweave.operators.chunks import keys_span_files
from wattweave.operators.points import (
    merge_by_day,
    merge_points,
    pack_points,
    packed_schema,
    unpack_points,
)
from wattweave.operators.thinning import downsample_to_minutes, summary_schema
from wattweave.schemas import Measurement
from wattweave.sources.tables import LogTable, SharedLog, find_affected_days


class PointTable:
    """The write log of one measurement. Appends act as upserts, because writes are merged into points on read."""

    def __init__(
        self, spark: SparkSession, path: str, measurement: Measurement
    ) -> None:
        self.path, self.measurement = path, measurement
        self._expired = LogTable(
            spark, f"{path}/expired", summary_schema(measurement), "ts"
        )

        def make_log(name: str, schema: str, key: str | None = None) -> SharedLog:
            return SharedLog(
                spark, f"{path}/{name}", schema, "ts", self._expired.rewrites, key
            )

        self._written = make_log("written", f"{measurement.schema}, run string")
        self._provisional = make_log("provisional", f"{measurement.schema}, run string")
        self._compacted = make_log(
            "compacted", packed_schema(measurement), key="site_id"
        )
        self._deleted = make_log("deleted", measurement.schema)

    def upsert(
        self,
        writes: DataFrame,
        job: str = "ingest",
        run_id: str | None = None,
        provisional: bool = False,
        clustered: bool = False,
    ) -> None:
        """Append writes, optionally tagged with a ``run_id`` so that the job can identify them later.

        A ``provisional`` write applies only while its point has no actual reading, regardless of ``seq``.
        Set ``clustered`` to skip the shuffle when the writes are already clustered by day.
        """
        log = self._provisional if provisional else self._written
        log.of(job).append(
            writes.withColumn("run", lit(run_id).cast("string")), clustered
        )

    def delete(
        self, points: DataFrame, job: str, read_from: DataFrame | None = None
    ) -> None:
        """Append tombstones for the writes of ``points`` in ``read_from``, which defaults to the current writes.

        Only those exact writes are deleted. A later write recreates its point, even with a lower ``seq``.
        """
        days = find_affected_days(points, utc_date("ts"), self.days())
        writes = self.writes(days.__contains__) if read_from is None else read_from
        self._deleted.of(job).append(
            _null_safe_filter_join(
                writes, points, (*self.measurement.keys, "ts"), "left_semi"
            )
        )

    def days(self) -> set[date]:
        """Return the UTC days that may contain writes."""
        logs = self._written, self._provisional, self._compacted, self._expired
        return {day for log in logs for day in log.days()}

    def writes(self, day_filter: Callable[[date], bool] | None = None) -> DataFrame:
        """Return the active writes, optionally limited to the UTC days that match ``day_filter``.

        Expired data appears as one write per series and minute, with the extra columns of ``downsample_to_minutes``.
        """
        return self._undeleted(
            _union_by_name(self._firm(day_filter), self._standing(day_filter)),
            day_filter,
        )

    def writes_since(self, start: datetime | None) -> DataFrame:
        """Return the writes with ``ts`` at or after ``start``, or all writes if ``start`` is ``None``."""
        if start is None:
            return self.writes()
        first_day = to_utc(start).date()
        return self.writes(lambda day: day >= first_day).filter(
            col("ts") >= timestamp_lit(start)
        )

    def points(self) -> DataFrame:
        """Return one row per point, skipping the merge if the table has only non-overlapping compacted files."""
        measurement = self.measurement
        other_logs = (self._written, self._provisional, self._deleted, self._expired)
        if self._compacted.days() and not any(log.days() for log in other_logs):
            packed_df = self._compacted.read()
            if not keys_span_files(
                packed_df.withColumn("utc_day", utc_date("ts")),
                [*measurement.keys, "utc_day"],
            ):
                return packed_df.select(
                    *measurement.keys, "ts", *measurement.fields, "seq"
                )
        return merge_points(self.writes(), measurement)

    def load_compacted(self, writes: DataFrame) -> None:
        """Store writes as one row per point, preserving the ``seq`` that set each field."""
        self._compacted.of("compact").append(
            merge_by_day(writes, self.measurement, pack_points), clustered=True
        )

    def compact_into(self, target: "PointTable") -> None:
        """Compact into the empty table ``target``. Both return the same data, even after further identical writes."""
        non_provisional_df = self._undeleted(self._firm(None), None)
        target.load_compacted(non_provisional_df.filter(isnull("n_points")))
        target._expired.append(non_provisional_df.filter(isnotnull("n_points")))
        target._provisional.of("compact").append(
            self._undeleted(self._standing(None), None)
        )

    def expire(self, cutoff_day: date) -> None:
        """Downsample the points before ``cutoff_day`` to one per minute. Only days with new files are read."""
        logs = (self._written, self._provisional, self._compacted, self._deleted)
        new_files = (
            path
            for log in logs
            for path in log.read(lambda day: day < cutoff_day).inputFiles()
        )
        has_new_files = {
            date.fromisoformat(path.split("/")[-2][-10:]) for path in new_files
        }.__contains__
        writes = self.writes(has_new_files)
        self._expired.rewrite(
            downsample_to_minutes(writes, self.measurement), read_from=writes
        )

    def _firm(self, day_filter: Callable[[date], bool] | None) -> DataFrame:
        compacted_df = (
            unpack_points(self._compacted.read(day_filter), self.measurement)
            if self._compacted.days()
            else None
        )
        return _union_by_name(
            self._written.read(day_filter),
            compacted_df,
            self._expired.read(filter(day_filter, self._expired.days())),
        )

    def _standing(self, day_filter: Callable[[date], bool] | None) -> DataFrame:
        """Return provisional writes with no actual reading. Only days with provisional writes are rescanned."""
        days = set(filter(day_filter, self._provisional.days()))
        provisional_df = self._provisional.read(days.__contains__)
        if not days:
            return provisional_df
        actual_df = self._firm(days.__contains__).filter(
            isnotnull(self.measurement.counters[0])
        )
        return _null_safe_filter_join(
            provisional_df, actual_df, (*self.measurement.keys, "ts"), "left_anti"
        )

    def _undeleted(
        self, writes: DataFrame, day_filter: Callable[[date], bool] | None
    ) -> DataFrame:
        if not self._deleted.days():
            return writes
        return _null_safe_filter_join(
            writes,
            self._deleted.read(day_filter),
            self.measurement.columns,
            "left_anti",
        )


def _union_by_name(*dfs: DataFrame | None) -> DataFrame:
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        present_dfs,
    )


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Iterable[str], how: str
) -> DataFrame:
    """Semi or anti join on ``join_keys`` using null-safe equality."""
    right_df = right_df.select(
        *[col(name).alias(f"other_{name}") for name in join_keys]
    )
    return left_df.join(
        right_df, [equal_null(name, f"other_{name}") for name in join_keys], how
    )

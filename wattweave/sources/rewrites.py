"""Replace day partitions of an append-only table without modifying existing files or blocking writers.

A rewrite is a snapshot containing the new rows and a manifest of the files they replace. Readers skip those
files as soon as it is published. Files appended concurrently are not in the manifest, so they stay visible.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from wattweave.sources import files
from wattweave.sources.editions import SnapshotStore

DAY_PARTITION_PREFIX = "utc_day="


@dataclass(frozen=True)
class RewrittenPartition:
    """A rewritten day: the ``folder`` of its new rows, if any remain, and the names of the appended files replaced."""

    folder: str | None
    replaced: frozenset[str]


class RewriteLog:
    """Tracks the partition rewrites of one table."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._editions = SnapshotStore(spark, base_dir)

    def days(self) -> dict[date, RewrittenPartition]:
        """Return the latest state of each rewritten day partition."""
        root = self._editions.folder
        return {
            date.fromisoformat(day): RewrittenPartition(
                version and f"{root}/{version}/{DAY_PARTITION_PREFIX}{day}",
                frozenset(file_names),
            )
            for day, (version, file_names) in self._manifest().items()
        }

    def publish(
        self, write_fn: Callable[[str], None], source_files: Iterable[str]
    ) -> None:
        """Replace ``source_files``, all files of the affected days, with the day partitions written by ``write_fn``."""
        files_by_day: dict[str, set[str]] = {}
        for source_file in source_files:
            *_, partition_dir, file_name = source_file.split("/")
            files_by_day.setdefault(
                partition_dir.removeprefix(DAY_PARTITION_PREFIX), set()
            ).add(file_name)

        def write_with_manifest(path: str) -> None:
            write_fn(path)
            manifest = self._manifest()
            written_partitions = files.list_names(self._spark, path)
            for day, file_names in files_by_day.items():
                version = (
                    path.rsplit("/", 1)[1]
                    if f"{DAY_PARTITION_PREFIX}{day}" in written_partitions
                    else None
                )
                manifest[day] = version, sorted(
                    file_names.union(manifest.get(day, (None, ()))[1])
                )
            files.write_text(self._spark, f"{path}/days.json", json.dumps(manifest))

        if files_by_day:
            self._editions.publish(write_with_manifest)

    def _manifest(self) -> dict[str, tuple[str | None, list[str]]]:
        snapshot = self._editions.latest()
        return (
            json.loads(files.read_text(self._spark, f"{snapshot.path}/days.json"))
            if snapshot
            else {}
        )

"""Versioned snapshots of fully rebuilt outputs: reports, compacted tables and cached extracts.

Each build writes a numbered snapshot to its own directory and commits it by writing a manifest next to it,
so readers never see partial output and a rebuild never overwrites the previous snapshot.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from wattweave.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """A committed build. ``fingerprint`` identifies the request it was built for."""

    path: str
    built_at: datetime
    fingerprint: str


class SnapshotStore:
    """The versioned snapshots of a single output."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark, self.folder = spark, base_dir

    def publish(
        self,
        write_fn: Callable[[str], None],
        built_at: datetime | None = None,
        fingerprint: str = "",
    ) -> Snapshot:
        """Call ``write_fn`` to create the next snapshot directory, then commit it by writing its manifest."""
        path = self._path(max(self._numbers(), default=0) + 1)
        snapshot = Snapshot(
            path, (built_at or datetime.now(UTC)).astimezone(UTC), fingerprint
        )
        write_fn(path)
        manifest = {
            "built_at": snapshot.built_at.isoformat(),
            "fingerprint": fingerprint,
            "bytes": files.total_bytes(self.spark, path),
        }
        files.write_text(self.spark, f"{path}.json", json.dumps(manifest))
        logger.info("published %s with %s bytes", path, manifest["bytes"])
        return snapshot

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot whose size still matches its manifest, if any."""
        snapshots = (
            self._complete(self._path(version))
            for version in sorted(self._numbers(), reverse=True)
        )
        return next(filter(None, snapshots), None)

    def fresh(
        self,
        write_fn: Callable[[str], None],
        now: datetime,
        max_age: timedelta,
        fingerprint: str = "",
    ) -> Snapshot:
        """Reuse the latest snapshot if it matches ``fingerprint`` and is younger than ``max_age``, else rebuild."""
        snapshot = self.latest()
        if (
            snapshot
            and snapshot.fingerprint == fingerprint
            and timedelta(0) <= now - snapshot.built_at < max_age
        ):
            logger.info("reusing %s, built at %s", snapshot.path, snapshot.built_at)
            return snapshot
        return self.publish(write_fn, now, fingerprint)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:06d}"

    def _numbers(self) -> set[int]:
        stems = (
            name.removesuffix(".json")
            for name in files.list_names(self.spark, self.folder)
        )
        return {int(stem) for stem in stems if stem.isdecimal()}

    def _complete(self, path: str) -> Snapshot | None:
        if not files.is_file(self.spark, f"{path}.json"):
            return None
        try:
            manifest = json.loads(files.read_text(self.spark, f"{path}.json"))
        except json.JSONDecodeError:
            return None
        if manifest["bytes"] != files.total_bytes(self.spark, path):
            logger.warning(
                "ignoring %s, which has changed since it was published", path
            )
            return None
        return Snapshot(
            path, datetime.fromisoformat(manifest["built_at"]), manifest["fingerprint"]
        )

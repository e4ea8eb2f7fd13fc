"""Shared query inputs and the default time bounds of a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattweave.ingest.messages import (
    ROUTES,
    Route,
    filter_accepted,
    decode_and_deduplicate,
)
from wattweave.operators.filters import filter_solar_plugs
from wattweave.operators.points import merge_points
from wattweave.plans.balance import minute_balance
from wattweave.plans.gaps import meter_minutes
from wattweave.schemas import METER, PLUG, SOLAR, Measurement
from wattweave.sources.inputs import read_table
from wattweave.sources.point_table import PointTable
from wattweave.sources.store import Store
from wattweave.sources.workspace import new_folder

# The default run time of scheduled jobs, and the train/test cutoff from which models are scored.
RUN_TIME = datetime(2024, 10, 30, 12, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 10, 29, tzinfo=UTC)
# Readings at or before this timestamp are excluded from reports.
HISTORY_START = datetime(2024, 6, 1, tzinfo=UTC)


class Dataset:
    """Provides access to the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def writes(self, measurement: Measurement) -> DataFrame:
        """Return the write log of a measurement."""
        if measurement == SOLAR:
            return filter_solar_plugs(self.writes(PLUG))
        return self.table(f"{measurement.name}_readings")

    def points(self, measurement: Measurement) -> DataFrame:
        """Return the merged points of a measurement."""
        return merge_points(self.writes(measurement), measurement)

    def meter_minutes(self) -> DataFrame:
        """Return gap-filled per-minute readings for every meter."""
        return meter_minutes(self.points(METER))

    def balance(self) -> DataFrame:
        """Return the per-minute energy balance for every site."""
        return minute_balance(self.points(METER), self.points(SOLAR))

    def accepted_messages(self, *routes: Route) -> DataFrame:
        """Return decoded messages with a valid reading for the given routes, or all routes by default."""
        return filter_accepted(
            decode_and_deduplicate(
                self.table("messages"), self.table("devices"), routes=routes or ROUTES
            )
        )

    def store(self) -> Store:
        """Load the meter and plug tables into a new store that jobs can safely modify."""
        store = Store(self.spark, new_folder(self.spark, "store"))
        store.upsert(
            {measurement: self.writes(measurement) for measurement in (METER, PLUG)}
        )
        return store

    def stored_copy(self, measurement: Measurement) -> str:
        """Load a measurement into a new table that jobs can safely modify, and return its path."""
        path = f"{new_folder(self.spark, 'store')}/{measurement.name}"
        PointTable(self.spark, path, measurement).upsert(self.writes(measurement))
        return path

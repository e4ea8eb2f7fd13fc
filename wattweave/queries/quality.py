"""Data quality queries that detect outages and faults in the readings."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.operators.points import union_measurements
from wattweave.plans import faults, fleet, quality
from wattweave.queries.dataset import Dataset
from wattweave.schemas import METER, PLUG, SOLAR


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List meter outages with their duration, the energy drawn during each and how much has been gap-filled."""
    return quality.detect_outages_with_fill_counts(
        Dataset(spark, data_dir).writes(METER)
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each site's day is covered by actual meter and solar readings."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_daily_coverage(dataset.writes(METER), dataset.writes(SOLAR))


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decreases in meter and plug counters and classify them as transient glitches or resets."""
    dataset = Dataset(spark, data_dir)
    return union_measurements(
        {
            measurement: quality.counter_drops(dataset.points(measurement), measurement)
            for measurement in (PLUG, METER)
        }
    ).drop("measurement")


def frozen_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a meter reader kept reporting the same values despite non-zero power."""
    return quality.detect_frozen_runs(Dataset(spark, data_dir).points(METER))


def overwritten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter fields that were written more than once with conflicting values."""
    return quality.overwritten_values(Dataset(spark, data_dir).writes(METER))


def area_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concurrent outages across a large share of an area's sites, which suggest a grid or network fault."""
    dataset = Dataset(spark, data_dir)
    return fleet.area_outages(dataset.writes(METER), dataset.table("sites"))


def shared_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of sites linked, directly or transitively, by repeated concurrent outages."""
    dataset = Dataset(spark, data_dir)
    return faults.find_fault_groups(dataset.writes(METER), dataset.table("sites"))

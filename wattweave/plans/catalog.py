"""Catalog statistics for the measurements, fields and series in the store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from wattweave.functions.timestamps import utc_date
from wattweave.operators.points import union_measurements
from wattweave.schemas import Measurement
from wattweave.sources.workspace import materialise

# 2**14 registers: about 8 kB per day, with a standard error below one percent.
_SKETCH_BITS = 14


def measurement_catalog(field_points: DataFrame) -> DataFrame:
    """Compute series count, point count, fill rate, and time and value ranges per measurement and field.

    The input must be merged, tagged points with one row per point and field.
    """
    field_points = materialise(field_points)
    field_stats = field_points.groupBy("measurement", "field_name").agg(
        count_distinct("site_id", "tag_text").alias("n_series"),
        count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("field_value").alias("min_value"),
        F.max("field_value").alias("max_value"),
    )
    point_counts = field_points.groupBy("measurement").agg(
        count_distinct("site_id", "tag_text", "ts").alias("n_all")
    )
    return field_stats.join(point_counts, "measurement").select(
        "measurement",
        "field_name",
        "n_series",
        "n_points",
        (col("n_points") / col("n_all")).alias("fill_share"),
        "first_ts",
        "last_ts",
        "min_value",
        "max_value",
    )


def build_daily_series_sketches(writes: Mapping[Measurement, DataFrame]) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per UTC day of the series that received writes."""
    active_df = union_measurements(
        {
            m: df.select("ts", xxhash64(*m.keys).alias("series"))
            for m, df in writes.items()
        }
    )
    sketch = hll_sketch_agg(xxhash64("measurement", "series"), _SKETCH_BITS)
    return active_df.groupBy(utc_date("ts").alias("utc_day")).agg(
        sketch.alias("sketch")
    )


def estimate_active_series(sketches: DataFrame, n_days: int = 7) -> DataFrame:
    """For each day with at least one sketch, estimate the active series count for that day and the trailing ``n_days``."""
    exploded_df = sketches.withColumn("age", explode(sequence(lit(0), lit(n_days - 1))))
    daily_counts = exploded_df.groupBy(date_add("utc_day", "age").alias("utc_day")).agg(
        hll_sketch_estimate(
            hll_union_agg(when(col("age") == 0, col("sketch")), True)
        ).alias("n_series"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(f"n_series_{n_days}d"),
    )
    return daily_counts.filter(col("n_series") > 0)

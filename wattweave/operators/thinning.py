"""Downsample old points to one per minute, preserving daily counter energy and mean power."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, try_divide, when

from wattweave.functions.timestamps import SECONDS_PER_MINUTE
from wattweave.operators.grid import resample
from wattweave.operators.points import merge_points
from wattweave.schemas import Measurement


def summary_schema(measurement: Measurement) -> str:
    """Return the output schema of ``downsample_to_minutes`` as a DDL string."""
    count_fields = [f"n_{name} bigint" for name in ("points", *measurement.gauges)]
    return ", ".join(
        [
            measurement.schema,
            *count_fields,
            *(f"{counter}_at timestamp" for counter in measurement.counters),
        ]
    )


def downsample_to_minutes(writes: DataFrame, measurement: Measurement) -> DataFrame:
    """Compute each gauge's mean, each counter's earliest value and ``n_points`` per series and non-empty minute.

    The output also includes the sample count of each mean and the timestamp of each counter value. These allow an
    existing summary in ``writes``, identified by a non-null ``n_points``, to be merged with late-arriving readings.
    """
    weights = {"n_points": lit(1)} | {
        f"n_{name}": isnotnull(name).cast("int") for name in measurement.gauges
    }
    timestamps = {
        f"{counter}_at": when(isnotnull(counter), col("ts"))
        for counter in measurement.counters
    }
    points = merge_points(writes.filter(isnull("n_points")), measurement).withColumns(
        weights | timestamps
    )
    combined_df = points.unionByName(
        writes.filter(isnotnull("n_points")).select(points.columns)
    )

    aggs = (
        {name: F.sum(name) for name in weights}
        | {name: F.min(name) for name in timestamps}
        | {"seq": F.max("seq")}
    )
    for gauge in measurement.gauges:
        aggs[gauge] = try_divide(
            F.sum(col(gauge) * col(f"n_{gauge}")), F.sum(f"n_{gauge}")
        )
    for counter in measurement.counters:
        aggs[counter] = min_by(counter, f"{counter}_at")
    return resample(
        combined_df,
        measurement.keys,
        SECONDS_PER_MINUTE,
        "ts",
        *[agg.alias(name) for name, agg in aggs.items()],
    )

"""Merge raw writes into points.

Writes with the same series and timestamp form one point, and each field takes its latest non-null value.
The merge is order-independent and idempotent, so late data and replays are safe.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    nvl2,
    pmod,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from wattweave.functions.timestamps import utc_date
from wattweave.operators.chunks import aggregate_in_chunks
from wattweave.schemas import Measurement

# Bit widths of the epoch second and ``seq`` in the sort key of ``select_boundary_writes``. 17 bits cover 36 hours.
_TIME_BITS, _SEQ_BITS = 17, 45


def last_value(field: str, order: Column | str) -> Column:
    """Aggregate to the last non-null value of ``field``, ordered by ``order``."""
    return max_by(field, nvl2(field, order, lit(None)))


def first_written(field: str) -> Column:
    """Aggregate unmerged writes to the value of ``field`` at the earliest point where it is non-null."""
    return min_by(field, when(isnotnull(field), struct("ts", bitwise_not("seq"))))


def last_written(field: str) -> Column:
    """Aggregate unmerged writes to the value of ``field`` at the latest point where it is non-null."""
    return last_value(field, struct("ts", "seq"))


def select_boundary_writes(
    writes: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    bucket: Column,
    with_last: bool = False,
) -> DataFrame:
    """Reduce each series and ``bucket`` to a few writes that preserve the result of ``first_written``.

    ``with_last`` also preserves ``last_written``. Both aggregates order by two columns, which makes Spark sort
    their entire input. To avoid that, the low bits of both columns are packed into one numeric sort key and
    the high bits are added to the grouping key.
    """
    epoch_seconds = unix_seconds("ts")
    seq = col("seq")
    time_bits = pmod(epoch_seconds, 2**_TIME_BITS) * 2**_SEQ_BITS
    seq_bits = pmod(seq, 2**_SEQ_BITS)
    sort_keys = (
        [seq_bits - time_bits, seq_bits + time_bits]
        if with_last
        else [seq_bits - time_bits]
    )

    def select_top_write(field: str, sort_key: Column) -> Column:
        # Rank nulls lowest rather than skipping them, so a bucket where the field is always null still keeps a write.
        rank = nvl2(field, sort_key, lit(-(2**62)))
        selected = {name: max_by(name, rank) for name in ("seq", "ts", field)}
        return struct(
            *[
                selected.get(name, lit(None)).alias(name)
                for name in ("seq", "ts", *fields)
            ]
        )

    boundary_writes = array(
        *[
            select_top_write(field, sort_key)
            for field in fields
            for sort_key in sort_keys
        ]
    )
    grouped = writes.groupBy(
        *keys, bucket, shiftright(epoch_seconds, _TIME_BITS), shiftright(seq, _SEQ_BITS)
    )
    return grouped.agg(boundary_writes.alias("edges")).select(*keys, inline("edges"))


def merge_points(
    writes: DataFrame, measurement: Measurement, *extra: Column
) -> DataFrame:
    """Merge writes into one row per point, with its highest ``seq`` and any ``extra`` aggregates.

    Writes are partially aggregated before the shuffle and the shuffle key includes the timestamp, so neither
    a high-volume site nor a frequently overwritten point causes skew.
    """
    fields = [last_value(field, "seq").alias(field) for field in measurement.fields]
    return writes.groupBy(*measurement.keys, "ts").agg(
        *fields, F.max("seq").alias("seq"), *extra
    )


def merge_by_day(
    writes: DataFrame,
    measurement: Measurement,
    merge: Callable[[DataFrame, Measurement], DataFrame] = merge_points,
    time: Column | str = "ts",
) -> DataFrame:
    """Apply ``merge`` to a large write log in bounded-size tasks, each covering a range of days and series.

    ``merge`` receives the measurement with an extra ``utc_day`` tag derived from ``time``. It needs no additional
    shuffle as long as it groups by all the keys.
    """
    daily_measurement = replace(measurement, tags=(*measurement.tags, "utc_day"))
    dated_df = writes.select(*measurement.columns, utc_date(time).alias("utc_day"))
    return aggregate_in_chunks(
        dated_df,
        ["utc_day", *measurement.keys],
        lambda df: merge(df, daily_measurement),
    ).drop("utc_day")


def packed_schema(measurement: Measurement) -> str:
    """Return the output schema of ``pack_points`` as a DDL string."""
    return ", ".join(
        [measurement.schema, *(f"{field}_seq bigint" for field in measurement.fields)]
    )


def pack_points(writes: DataFrame, measurement: Measurement) -> DataFrame:
    """Apply ``merge_points``, recording ``<field>_seq`` where a field's value predates the point's latest write."""
    field_seqs = {
        field: F.max(when(isnotnull(field), col("seq"))) for field in measurement.fields
    }
    older_seqs = [
        when(seq < F.max("seq"), seq).alias(f"{field}_seq")
        for field, seq in field_seqs.items()
    ]
    return merge_points(writes, measurement, *older_seqs)


def unpack_points(packed_df: DataFrame, measurement: Measurement) -> DataFrame:
    """Expand ``pack_points`` output into the minimal set of writes that merges with others as the originals would."""
    field_seqs = {
        field: coalesce(f"{field}_seq", "seq") for field in measurement.fields
    }
    writes = packed_df.withColumn(
        "write_seq", explode(array_distinct(array("seq", *field_seqs.values())))
    )
    fields = [
        when(seq == col("write_seq"), col(field)).alias(field)
        for field, seq in field_seqs.items()
    ]
    return writes.select(
        col("write_seq").alias("seq"), *measurement.keys, "ts", *fields
    )


def deduplicate_writes(writes: DataFrame, measurement: Measurement) -> DataFrame:
    """Remove duplicate writes and overwritten values."""
    return unpack_points(pack_points(writes, measurement), measurement)


def get_field_points(
    writes: DataFrame, measurement: Measurement, field: str
) -> DataFrame:
    """Return the merged points where ``field`` is non-null, dropping all other fields."""
    non_null_df = writes.filter(isnotnull(field))
    return non_null_df.groupBy(*measurement.keys, "ts").agg(
        max_by(field, "seq").alias(field)
    )


def union_measurements(dfs: Mapping[Measurement, DataFrame]) -> DataFrame:
    """Union several measurements, labelled by a ``measurement`` column. Missing columns are filled with null."""
    labelled_dfs = [
        df.select(lit(measurement.name).alias("measurement"), "*")
        for measurement, df in dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def union_points(points: Mapping[Measurement, DataFrame]) -> DataFrame:
    """Unpivot the points of several measurements to long format, with one row per point and non-null field."""
    unpivoted_dfs = {
        measurement: df.unpivot(
            [*measurement.keys, "ts"],
            list(measurement.fields),
            "field_name",
            "field_value",
        )
        for measurement, df in points.items()
    }
    return union_measurements(unpivoted_dfs).filter(isnotnull("field_value"))

"""Helpers for evaluating expensive column expressions efficiently."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row regardless of downstream operations.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse a string again
    for every reference. The optimiser cannot inline the output of a generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        inline(array(struct(*[value.alias(name) for name, value in columns.items()])))
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive work if it has fewer partitions than there are cores.

    A batch is often a single small file. Inputs large enough to make the shuffle costly are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df

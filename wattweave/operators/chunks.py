"""High-cardinality aggregations with bounded task size.

Before a shuffle, Spark partially aggregates rows in a hash map with one entry per group in the task's input. When few rows
share a group, this saves nothing, and a scan of well-compressed files fills the map with tens of millions of entries.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    input_file_name,
    when,
    xxhash64,
)

from wattweave.sources.workspace import materialise

ROWS_PER_TASK = 500_000


def aggregate_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Range-partition by ``keys`` and apply ``aggregate``, whose groupings must all include ``keys``.

    Chunks (rows with equal keys) are counted eagerly to give each task about ``rows_per_task`` rows. A larger chunk, such as
    a burst of duplicates, would overload its task, so it is partially aggregated and then shuffled by the full grouping key.
    """
    chunk_hash = xxhash64(*keys)
    is_skewed = col("count") > rows_per_task
    chunk_sizes = df.groupBy(chunk_hash.alias("_chunk")).count()
    n_rows, n_skewed = chunk_sizes.agg(
        F.sum(when(~is_skewed, col("count"))), count_if(is_skewed)
    ).first()
    n_tasks = max(
        math.ceil((n_rows or 0) / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if not n_skewed:
        return aggregate(df.repartitionByRange(n_tasks, *keys))
    skewed_chunks = broadcast(
        materialise(chunk_sizes.filter(is_skewed).select("_chunk"))
    )
    regular_df, skewed_df = (
        df.join(skewed_chunks, chunk_hash == col("_chunk"), how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate(regular_df.repartitionByRange(n_tasks, *keys)).union(
        aggregate(skewed_df)
    )


def keys_span_files(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key appears in more than one input file."""
    key_files = df.select(*keys, xxhash64(input_file_name()).alias("file"))
    return (
        not key_files.groupBy(*keys)
        .agg((F.min("file") < F.max("file")).alias("spans"))
        .filter("spans")
        .isEmpty()
    )

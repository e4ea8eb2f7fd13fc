"""Skew-safe Spark helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattweave.sources.workspace import new_folder

ROWS_PER_SALT = 100_000
# Maximum measured in-memory size at which a lookup table is broadcast.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage, clean up its upstream shuffle files, and read it back.

    By default Spark keeps shuffle files until their plan is garbage-collected, so the files from every step would
    accumulate on executor disks.
    """
    spark = df.sparkSession
    path = new_folder(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    min_rows: int = 1,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add group aggregates to each row, dropping groups smaller than ``min_rows``. Keys must not be null.

    Unlike a window function, this never forces a large group into a single task: aggregates are combined map-side
    and attached with a salted join, with the number of salts proportional to the group's size.
    """
    n_salts = ceil(count("*") / rows_per_salt).alias("_n_salts")
    groups_df = df.groupBy(*keys).agg(*aggregates, n_salts, count("*").alias("_n_rows"))
    groups_df = materialize(
        groups_df.filter(col("_n_rows") >= min_rows).drop("_n_rows")
    )
    # Salting only the N largest groups is enough: any other group holds less than 1/N of the rows.
    hot_keys_df = (
        groups_df.filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"), *keys)
        .limit(100_000)
    )
    salted_df = df.join(
        broadcast(hot_keys_df.select(*keys, "_n_salts")), list(keys), "left"
    )
    salted_df = salted_df.withColumn(
        "_salt", pmod(xxhash64(spread_by), coalesce("_n_salts", lit(1)))
    )
    replicated_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    )
    return (
        salted_df.drop("_n_salts")
        .join(replicated_df.drop("_n_salts"), [*keys, "_salt"])
        .drop("_salt")
    )


def build_block_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, block_load: int
) -> DataFrame:
    """Split groups into blocks of about ``block_load`` and replicate each row to every block pair it is compared in.

    Input rows need a ``load`` weight and an ``is_outsider`` flag. Non-outsiders in a group are not compared with each
    other, so the output grows only linearly with their count. Each output row has its block id in ``own`` and the
    pair's block ids in ``low`` and ``high``.
    """
    is_outsider = col("is_outsider")
    conditions = {"n_outside": is_outsider, "n_inside": ~is_outsider}
    block_counts = [
        ceil(F.sum(col("load") * cond.cast("int")) / block_load).alias(name)
        for name, cond in conditions.items()
    ]
    counted_df = with_group_aggregates(
        df, keys, *block_counts, spread_by=id_col
    ).filter(col("n_outside") > 0)
    id_hash = xxhash64(id_col)
    n_outside = col("n_outside")
    own_block = when(is_outsider, pmod(id_hash, n_outside)).otherwise(
        n_outside + pmod(id_hash, "n_inside")
    )
    partner_block = explode(
        sequence(
            lit(0), n_outside + when(is_outsider, col("n_inside")).otherwise(0) - 1
        )
    )
    paired_df = counted_df.select(
        *df.columns, own_block.alias("own"), partner_block.alias("partner")
    )
    return paired_df.withColumns(
        {"low": least("own", "partner"), "high": greatest("own", "partner")}
    ).drop("partner")

"""A lookup join that handles large lookup tables and skewed join keys."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from wattweave.sources.workspace import materialise

logger = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 128 * 2**20
ROWS_PER_SALT = 500_000
# Only the most frequent keys are salted. Any key beyond this limit holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 100_000
_CELL_BYTES = 24


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a flat DataFrame from its rows, since file sizes reflect compression."""
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        df.agg(F.sum(sum(byte_lengths, lit(_CELL_BYTES * len(df.columns))))).first()[0]
        or 0
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    spread_by: str,
    how: str = "left",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` that is unique on ``keys``, using an inner, left, semi or anti join.

    The lookup table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise both
    sides are shuffled, and each skewed key is salted with a hash of the fact column ``spread_by`` to
    distribute its rows over enough tasks. Only the lookup rows of skewed keys are replicated.
    """
    join_keys = list(keys)
    size_bytes = estimate_size_bytes(lookup_df)
    if size_bytes <= broadcast_bytes:
        return fact_df.join(broadcast(lookup_df), join_keys, how)

    logger.info(
        "joining on %s with salt, as %d bytes are too many to broadcast",
        ", ".join(join_keys),
        size_bytes,
    )
    # Detect skew on a hash of the join key: it has a fixed size and also covers null keys, which can be skewed too.
    fact_df, lookup_df = (
        df.withColumn("_key", xxhash64(*join_keys)) for df in (fact_df, lookup_df)
    )
    salt_counts = fact_df.groupBy("_key").agg(
        ceil(count("*") / rows_per_salt).alias("_n_salts")
    )
    skewed_keys = materialise(
        salt_counts.filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    fact_df, lookup_df = (
        df.join(broadcast(skewed_keys), "_key", "left")
        .fillna({"_n_salts": 1})
        .drop("_key")
        for df in (fact_df, lookup_df)
    )
    salted_df = fact_df.withColumn("_salt", pmod(xxhash64(spread_by), "_n_salts")).drop(
        "_n_salts"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    ).drop("_n_salts")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )

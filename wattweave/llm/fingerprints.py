"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's shingles (Broder, SEQUENCES 1997).

A sketch is an ascending array of non-negative longs. Sketches are mergeable, and all estimates are exact for texts
with fewer than k distinct shingles. Sketches must have the same k to be merged or compared.
All public functions except ``merge_sketches_by_key`` are row-wise column expressions that leave other columns untouched.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    lpad,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from wattweave.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from wattweave.llm.texts import (
    SHINGLE_WORDS,
    chunks,
    compute_shingle_hashes,
    make_text_udf,
    whole_text,
)
from wattweave.sources.workspace import ship_library

# Bounds the standard error of the Jaccard estimate at 0.044.
SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1
_NUM_MERGE_SALTS = 1024


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build a sketch of the full text's distinct word shingles, ignoring differences in case and ASCII whitespace.

    A text shorter than ``shingle_words`` is a single shingle, so null, empty and blank texts share a one-hash sketch.
    """
    return make_text_udf(
        partial(_bottom_k_hashes, k=k, shingle_words=shingle_words), "array<long>"
    )(text)


def build_sketches(
    *texts: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build an array with one sketch per text column. Separate ``build_sketch`` calls would each use a Python worker."""
    ship_library(SparkSession.active())
    n_texts = len(texts)

    @arrow_udf("array<array<long>>")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sketches = [
            _bottom_k_hashes(chunk, k, shingle_words)
            for chunk in chunks(batch.flatten())
        ]
        return to_list_array(
            pa.concat_arrays(sketches), np.arange(len(batch) + 1) * n_texts
        )

    return sketch_batch(array(*map(whole_text, texts)))


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union. Text chunks overlapping by ``shingle_words - 1`` words yield the full text's sketch."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``column`` by key, for groups of any size. Null keys are kept; all-null groups are dropped."""
    hashes_df = df.select(
        struct(*keys).alias("key"), explode(column).alias("hash")
    ).distinct()
    for salt in (pmod("hash", lit(_NUM_MERGE_SALTS)), lit(0)):
        row_num = row_number().over(Window.partitionBy("key", "salt").orderBy("hash"))
        hashes_df = (
            hashes_df.withColumn("salt", salt)
            .withColumn("place", row_num)
            .filter(col("place") <= k)
        )
    return (
        hashes_df.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("merged"))
        .select("key.*", col("merged").alias(column))
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""
    union_sketch = merge_sketches(left, right, k)
    return size(array_intersect(union_sketch, array_intersect(left, right))) / size(
        union_sketch
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Only hashes within the range of the reference sketch are comparable. Returns null if the query is too small to have any.
    """
    hash_cutoff = coalesce(get(reference, k - 1), lit(_MAX_HASH))
    comparable_hashes = F.filter(query, lambda x: x <= hash_cutoff)
    return try_divide(size(array_intersect(query, reference)), size(comparable_hashes))


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    return coalesce(
        try_divide(lit((k - 1.0) * _MAX_HASH), get(sketch, k - 1)), size(sketch)
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), "")


def _bottom_k_hashes(texts: pa.Array, k: int, shingle_words: int) -> pa.Array:
    sketches = [
        hashes[run_start_mask(hashes)][:k]
        for hashes in compute_shingle_hashes(texts, shingle_words)
    ]
    sizes = np.fromiter(map(len, sketches), np.int64)
    return to_list_array(
        (np.concatenate(sketches) >> 1).view(np.int64), lengths_to_offsets(sizes)
    )

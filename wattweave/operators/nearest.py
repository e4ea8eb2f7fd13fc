"""Approximate nearest neighbour search over unit vectors, with cost linear in the number of vectors.

In each of several hash tables, the vectors are sorted by the signs of random projections and split into equal-sized
blocks, so similar vectors tend to share a block regardless of their distribution. Each task multiplies one block by
its transpose and emits the top k per row. Candidates are then expanded with two-hop neighbours (Dong, Charikar and
Li, WWW 2011). Rounds repeat until the target recall is reached, measured by exact search on a fixed number of probes.

Functions that run on executors are nested, so executors need NumPy and pandas but not this package.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    desc,
    floor,
    lit,
    pandas_udf,
    posexplode,
    rint,
    row_number,
    struct,
    xxhash64,
    zip_with,
)

from wattweave.operators.series import (
    SeriesSpec,
    with_balanced_chunks,
    with_row_numbers,
)
from wattweave.sources.workspace import stage_as_table

BLOCK_SIZE = 2000
TABLES_PER_ROUND = 12

_N_PROBES = 400
_CODE_BITS = 48
# Scores that differ only beyond this many decimals are treated as ties.
_DECIMALS = 13


def find_nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.95, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find ``k`` approximate neighbours (``peer_id``) by dot product (``score``) for rows of ``id`` and unit ``vector``.

    ``rank`` starts at 1, with ties broken by the lower id. At least a fraction ``recall`` of the neighbours found for
    the probes score as high as the probe's true k-th nearest neighbour.
    """
    vectors = stage_as_table(vectors.select("id", "vector"))
    probes = vectors.orderBy(xxhash64("id")).limit(_N_PROBES).toArrow().to_pandas()
    n_rows = vectors.count()
    thresholds = _compute_top_k_thresholds(probes, vectors, k)
    n_blocks = max(-(-n_rows // max(block_size, 2 * k + 2)), 1)
    top_k = None
    for iteration in count():
        candidates = _search_blocks(
            _assign_blocks(vectors, probes, n_rows, n_blocks, seed=iteration), k
        )
        top_k = stage_as_table(
            _select_top_k(
                candidates if top_k is None else candidates.union(top_k.drop("rank")), k
            )
        )
        top_k = stage_as_table(
            _select_top_k(
                top_k.drop("rank").union(_expand_two_hop_neighbours(top_k, vectors)), k
            )
        )
        is_hit = col("score") >= col("needed") - 10.0 ** (2 - _DECIMALS)
        measured_recall = (
            top_k.join(thresholds, "id").agg(avg(is_hit.cast("int"))).first()[0]
        )
        if measured_recall is None or measured_recall >= recall:
            return top_k


def _assign_blocks(
    vectors: DataFrame, sample: pd.DataFrame, n_rows: int, n_blocks: int, seed: int
) -> DataFrame:
    """Assign each vector a ``block`` per hash ``table``. Projections favour the sample's high-variance directions."""

    @pandas_udf("array<bigint>")
    def compute_hash_codes(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch.tolist())
        sample_matrix = np.stack(sample["vector"].tolist())
        mean = sample_matrix.mean(axis=0)
        weights = np.random.default_rng(seed).standard_normal(
            (len(sample_matrix), TABLES_PER_ROUND * _CODE_BITS)
        )
        signs = ((matrix - mean) @ ((sample_matrix - mean).T @ weights) > 0).reshape(
            -1, TABLES_PER_ROUND, _CODE_BITS
        )
        return pd.Series(list(signs @ 2 ** np.arange(_CODE_BITS)))

    series = SeriesSpec(["table"], "place", "chunk")
    hashed_df = vectors.select(
        "*", posexplode(compute_hash_codes("vector")).alias("table", "code")
    )
    chunked_df = with_balanced_chunks(
        hashed_df.withColumn("place", struct("code", "id")), series
    )
    numbered_df = with_row_numbers(chunked_df, series, "row_no")
    return numbered_df.select(
        "table",
        floor((col("row_no") - 1) / n_rows * n_blocks).alias("block"),
        "id",
        "vector",
    )


def _make_top_k_search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a function that finds the top ``k`` candidates for each query vector, excluding the query itself."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        query_ids = queries["id"].to_numpy()
        peer_ids = candidates["id"].to_numpy()
        scores = (
            np.stack(queries["vector"].tolist())
            @ np.stack(candidates["vector"].tolist()).T
        ).round(_DECIMALS)
        scores[query_ids[:, None] == peer_ids] = -np.inf
        row_idx, matches = np.arange(len(query_ids)), []
        for _ in range(k):
            best_idx = scores.argmax(axis=1)
            matches.append(
                pd.DataFrame(
                    {
                        "id": query_ids,
                        "peer_id": peer_ids[best_idx],
                        "score": scores[row_idx, best_idx],
                    }
                )
            )
            scores[row_idx, best_idx] = -np.inf
        top_k = pd.concat(matches)
        return top_k[np.isfinite(top_k["score"])]

    return search


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    search = _make_top_k_search(k)
    schema = "id bigint, peer_id bigint, score double"
    return blocks.groupBy("table", "block").applyInPandas(
        lambda block: search(block, block), schema
    )


def _compute_top_k_thresholds(
    probes: pd.DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Return the lowest score in each probe's exact top ``k``, as the column ``needed``."""
    search = _make_top_k_search(k)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (search(probes, batch) for batch in batches)

    top_k = _select_top_k(
        vectors.mapInPandas(search_batches, "id bigint, peer_id bigint, score double"),
        k,
    )
    return stage_as_table(top_k.groupBy("id").agg(F.min("score").alias("needed")))


def _expand_two_hop_neighbours(top_k: DataFrame, vectors: DataFrame) -> DataFrame:
    second_hop = top_k.select(col("id").alias("via"), "peer_id")
    pairs = (
        top_k.select("id", col("peer_id").alias("via"))
        .join(second_hop, "via")
        .where(col("id") != col("peer_id"))
    )
    joined_df = (
        pairs.select("id", "peer_id")
        .distinct()
        .join(vectors, "id")
        .join(vectors.toDF("peer_id", "peer"), "peer_id")
    )
    dot_product = aggregate(
        zip_with("vector", "peer", lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
    return joined_df.select(
        "id",
        "peer_id",
        (rint(dot_product * 10.0**_DECIMALS) / 10.0**_DECIMALS).alias("score"),
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = (
        candidates.repartition("id")
        .groupBy("id", "peer_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("score"), "peer_id"))
    return pairs.withColumn("rank", rank).where(col("rank") <= k)

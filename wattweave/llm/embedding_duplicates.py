"""Near-duplicate embedding detection using PCA-ordered tiled comparison.

Unit vectors are rotated so that the highest-energy dimensions come first. Tiles are multiplied over the leading
dimensions only; by Cauchy-Schwarz, the remaining dimensions add at most the product of the two suffix norms. A pair is
pruned once this upper bound falls below the threshold, and the few remaining pairs are verified on the original vectors.

Comparing all tiles would still be quadratic, so random-hyperplane LSH assigns vectors to buckets (``cell``) of about
one block each, with enough hash tables that a pair at the threshold almost certainly collides (Charikar, STOC 2002).
A pair is counted only in the first table where it collides. Oversized buckets are split into blocks, exact duplicates
are compared only once, and tasks emit counts and one edge per vector rather than all matching pairs.

Near-duplicates too numerous for one block form a dense cluster (``crowd``), whose members all lie within half the
threshold angle of a centroid. They match each other by the triangle inequality, so their blocks only need to be
compared with the other vectors in a bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from wattweave.llm.arrays import to_list_array, union_components
from wattweave.llm.groups import (
    BROADCAST_THRESHOLD_BYTES,
    build_block_pairs,
    materialize,
    with_group_aggregates,
)
from wattweave.operators.columns import with_columns_once
from wattweave.operators.components import connected_components
from wattweave.operators.joins import lookup_join
from wattweave.sources.workspace import ship_library

BLOCK_ROWS = 4096
# Caps both the rows and the dimensions of the sample used to fit PCA axes and dense clusters. These only affect speed.
SAMPLE_ROWS = 4096

_TILE_ROWS, _PAIRS_AT_ONCE = 512, 4096
# Fractions of the dimensions at which the upper bound is checked.
_GRID_STEPS = (0.375, 0.625)
# Well above float32 rounding error.
_TOLERANCE = 1e-3
_CELL = ["length", "table", "cell"]
_LINKS = "node long, root long, n_links long"
_MAX_CROWDS, _NO_CROWD = 256, -1


@dataclass(frozen=True)
class Cells:
    """LSH scheme with ``n_tables`` hash tables, each bucketing vectors by the signs of ``n_bits`` random projections."""

    n_bits: int
    n_tables: int

    @classmethod
    def sized_for(
        cls, n_blocks: float, threshold: float, miss_probability: float
    ) -> "Cells":
        """Choose about one bucket per block, and enough tables to meet ``miss_probability`` for a pair at the threshold."""
        n_bits = math.ceil(math.log2(max(n_blocks, 1))) if miss_probability else 0
        table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            n_bits,
            (
                math.ceil(math.log(miss_probability, table_miss_prob))
                if table_miss_prob
                else 1
            ),
        )

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bucket ids, with shape (vectors, tables)."""
        planes = np.random.default_rng(0).standard_normal(
            (matrix.shape[1], self.n_tables * self.n_bits)
        )
        return (matrix @ planes > 0).reshape(
            len(matrix), self.n_tables, self.n_bits
        ) @ 2 ** np.arange(self.n_bits)


@dataclass(frozen=True)
class EmbeddingProfile:
    """Principal ``axes`` and dense cluster ``centres`` (largest first), fitted on vectors of the most common length."""

    axes: np.ndarray
    centres: np.ndarray

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the principal axes. Vectors of any other length are not rotated."""
        return (
            unit_vectors @ self.axes
            if len(self.axes) == unit_vectors.shape[1]
            else unit_vectors
        ).astype(np.float32)

    def crowd_of(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return each vector's dense cluster id, or ``_NO_CROWD`` if it has none."""
        if len(self.axes) != unit_vectors.shape[1] or not len(self.centres):
            return np.full(len(unit_vectors), _NO_CROWD)
        in_cluster = (
            unit_vectors @ self.centres.T > math.cos(math.acos(threshold) / 2) + 1e-9
        )
        return np.where(in_cluster.any(axis=1), in_cluster.argmax(axis=1), _NO_CROWD)


def find_duplicate_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components, returning one row per ``vec_id``.

    ``n_links`` counts the other vectors whose ``embedding`` has a cosine similarity of at least ``threshold``,
    ``component_id`` is the smallest id in the component, and ``kept`` is true for the row with that id.

    There are no false positives. A pair at the threshold is missed with probability at most ``miss_probability``;
    0 forces an exhaustive comparison. Vectors that are null, empty, all zero or contain a null or non-finite value
    never match, nor do vectors of different lengths. Duplicate ids are resolved by keeping the vector that sorts
    first, and rows with a null id are dropped. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    by_id = vectors.filter(isnotnull("vec_id")).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    vectors = materialize(by_id.agg(F.min("embedding").alias("embedding")))
    is_valid = exists("embedding", lambda x: x != 0) & forall(
        "embedding", lambda x: F.abs(x) < math.inf
    )
    aggregates = F.min("vec_id").alias("node"), count("*").alias("n_copies")
    hash_cols = {name: xxhash64(lit(name), "embedding") for name in ("high", "low")}
    hashed_df = with_group_aggregates(
        vectors.filter(is_valid).withColumns(hash_cols),
        list(hash_cols),
        *aggregates,
        spread_by="vec_id"
    )
    members_df = materialize(hashed_df.drop(*hash_cols))
    distinct_df = (
        members_df.filter(col("vec_id") == col("node"))
        .withColumn("length", size("embedding"))
        .drop("vec_id")
    )

    lsh = Cells.sized_for(distinct_df.count() / block_rows, threshold, miss_probability)
    profile = _fit_embedding_profile(distinct_df, threshold, block_rows)
    bucketed_df = materialize(_assign_buckets(distinct_df, lsh, profile, threshold))
    tiles = (
        _build_tiles(bucketed_df, block_rows)
        .join(distinct_df.select("node", "embedding"), "node")
        .groupBy(*_CELL, "low", "high")
    )
    tile_edges_df = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, lsh, profile, threshold), _LINKS
    )
    edges_df = materialize(tile_edges_df.union(_link_dense_clusters(bucketed_df)))
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = materialize(
        degrees_df.join(
            connected_components(edges_df.select("node", "root")), "node", "left"
        )
    )
    assignments_df = lookup_join(
        members_df.drop("embedding"),
        components_df,
        "node",
        spread_by="vec_id",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )
    component_id = coalesce("root", "node", "vec_id")
    return vectors.join(assignments_df, "vec_id", "left").select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("n_copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def iter_candidate_pairs(
    rotated: np.ndarray, left: range, right: range, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i in ``left``, j in ``right``, i < j) not pruned by the similarity upper bounds."""
    prefix_dims = [math.ceil(fraction * rotated.shape[1]) for fraction in _GRID_STEPS]
    suffix_norm = {dim: np.linalg.norm(rotated[:, dim:], axis=1) for dim in prefix_dims}
    # Append the suffix norm as an extra dimension so that one matrix product yields the upper bound.
    prefixes = np.column_stack(
        [rotated[:, : prefix_dims[0]], suffix_norm[prefix_dims[0]]]
    )
    for row_start, col_start in product(left[::_TILE_ROWS], right[::_TILE_ROWS]):
        if row_start > col_start:
            continue
        bounds = (
            prefixes[row_start : min(row_start + _TILE_ROWS, left.stop)]
            @ prefixes[col_start : min(col_start + _TILE_ROWS, right.stop)].T
        )
        candidates = np.flatnonzero(bounds >= threshold - _TOLERANCE)
        for batch_start in range(0, len(candidates), _PAIRS_AT_ONCE):
            i, j = np.divmod(
                candidates[batch_start : batch_start + _PAIRS_AT_ONCE], bounds.shape[1]
            )
            is_ordered = i + row_start < j + col_start
            bound, i, j = (
                values[is_ordered]
                for values in (bounds[i, j], i + row_start, j + col_start)
            )
            for prev_dim, dim in pairwise(prefix_dims):
                bound += np.einsum(
                    "ij,ij->i", rotated[i, prev_dim:dim], rotated[j, prev_dim:dim]
                )
                bound += suffix_norm[dim][i] * suffix_norm[dim][j]
                bound -= suffix_norm[prev_dim][i] * suffix_norm[prev_dim][j]
                bound, i, j = (
                    values[bound >= threshold - _TOLERANCE] for values in (bound, i, j)
                )
            yield i, j


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _fit_embedding_profile(
    vectors: DataFrame, threshold: float, block_rows: int
) -> EmbeddingProfile:
    most_common = (
        vectors.filter(col("length") <= SAMPLE_ROWS)
        .groupBy("length")
        .count()
        .orderBy(desc("count"))
        .first()
    )
    if most_common is None:
        return EmbeddingProfile(np.zeros((0, 0)), np.zeros(0))
    is_sampled = pmod(xxhash64("node"), lit(most_common["count"])) < SAMPLE_ROWS
    sample = (
        vectors.filter((col("length") == most_common["length"]) & is_sampled)
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    unit_vectors = _l2_normalize(
        _to_scaled_matrix(sample["embedding"].combine_chunks())
    )
    is_neighbor = np.concatenate(
        [
            chunk @ unit_vectors.T >= threshold
            for chunk in np.array_split(unit_vectors, 8)
        ]
    )
    centroids = []
    n_neighbors = is_neighbor.sum(axis=1)
    while len(centroids) < _MAX_CROWDS and n_neighbors.max() > max(
        block_rows * len(unit_vectors) / most_common["count"], 2
    ):
        in_cluster = is_neighbor[n_neighbors.argmax()] & (n_neighbors > 0)
        centroids.append(_l2_normalize(unit_vectors[in_cluster].sum(axis=0)))
        n_neighbors = np.where(
            in_cluster, 0, n_neighbors - is_neighbor[in_cluster].sum(axis=0)
        )
    return EmbeddingProfile(
        np.linalg.eigh(unit_vectors.T @ unit_vectors)[1][:, ::-1].copy(),
        np.array(centroids),
    )


def _assign_buckets(
    vectors: DataFrame, lsh: Cells, profile: EmbeddingProfile, threshold: float
) -> DataFrame:
    """Assign each vector a dense cluster (``crowd``) and an LSH bucket (``cell``) per ``table``, dropping the embedding."""

    @arrow_udf("crowd long, cells array<long>")
    def assign_batch(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        cluster_ids = np.zeros(len(batch), np.int64)
        bucket_ids = np.zeros((len(batch), lsh.n_tables), np.int64)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                row_indices, -(-len(row_indices) // BLOCK_ROWS)
            ):
                matrix = _to_scaled_matrix(batch.take(chunk))
                cluster_ids[chunk], bucket_ids[chunk] = profile.crowd_of(
                    _l2_normalize(matrix), threshold
                ), lsh.of(matrix)
        bucket_lists = to_list_array(
            bucket_ids.ravel(), np.arange(len(batch) + 1) * lsh.n_tables
        )
        return pa.StructArray.from_arrays(
            [cluster_ids, bucket_lists], ["crowd", "cells"]
        )

    assigned_df = with_columns_once(vectors, {"place": assign_batch("embedding")})
    exploded_buckets = posexplode("place.cells").alias("table", "cell")
    return assigned_df.select(
        "node", "n_copies", "length", "place.crowd", exploded_buckets
    )


def _build_tiles(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Build the block pairs for every bucket, skipping comparisons within the bucket's largest dense cluster."""
    largest_cluster_df = (
        bucketed_df.filter(col("crowd") != _NO_CROWD)
        .groupBy(_CELL)
        .agg(F.min("crowd").alias("largest"))
    )
    joined_df = lookup_join(
        bucketed_df,
        largest_cluster_df,
        *_CELL,
        spread_by="node",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES
    )
    blocking_cols = {
        "is_outsider": ~col("crowd").eqNullSafe(col("largest")),
        "load": lit(1),
    }
    # Bucket sizes vary and splitting a bucket doubles its shuffle volume, so allow blocks of up to twice the average.
    return build_block_pairs(
        joined_df.withColumns(blocking_cols), _CELL, "node", 2 * block_rows
    ).drop("largest", *blocking_cols)


def _link_dense_clusters(bucketed_df: DataFrame) -> DataFrame:
    members_df = bucketed_df.filter((col("table") == 0) & (col("crowd") != _NO_CROWD))
    aggregates = F.min("node").alias("root"), F.sum("n_copies").alias("n_inside")
    clusters_df = with_group_aggregates(
        members_df, ["crowd"], *aggregates, spread_by="node"
    )
    return clusters_df.select("node", "root", col("n_inside") - col("n_copies"))


def _compare_tile(
    tile: pa.Table, lsh: Cells, profile: EmbeddingProfile, threshold: float
) -> pa.Table:
    """Compare a block with itself or another block, returning each matched ``node``, its ``n_links`` and local ``root``."""
    tile = tile.sort_by("own")
    nodes, n_copies, cluster_ids, block_ids = (
        tile[name].to_numpy() for name in ("node", "n_copies", "crowd", "own")
    )
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    matrix = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    earlier_buckets = lsh.of(matrix)[:, :table]

    n_links = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    left = range(np.searchsorted(block_ids, low, "right"))
    right = range(np.searchsorted(block_ids, high), len(block_ids))
    for i, j in iter_candidate_pairs(
        profile.rotate(_l2_normalize(matrix)), left, right, threshold
    ):
        is_new = (earlier_buckets[i] != earlier_buckets[j]).all(axis=1)
        is_new &= (cluster_ids[i] != cluster_ids[j]) | (cluster_ids[i] == _NO_CROWD)
        i, j = i[is_new], j[is_new]
        is_match = (
            np.einsum("ij,ij->i", matrix[i], matrix[j]) / (norms[i] * norms[j])
            >= threshold
        )
        i, j = i[is_match], j[is_match]
        np.add.at(n_links, np.append(i, j), n_copies[np.append(j, i)])
        root = union_components(root, i, j)
    return pa.table({"node": nodes, "root": nodes[root], "n_links": n_links}).filter(
        n_links > 0
    )

"""Cluster near-duplicate documents using DartMinHash LSH bands and exact verification.

Similarity is the weighted Jaccard similarity of the texts' five-word shingles, weighted by occurrence count.

1. Texts with identical shingles are deduplicated, with the smallest id as their representative.
2. The smallest id in each LSH bucket is its *pivot*. All documents with the same pivot form a group, so any two
   documents that share a band also share a group.
3. Groups are split into blocks of bounded size. Each task computes exact similarities for one block and its pivot,
   and emits one edge per document regardless of how many pairs are similar.
4. Cross-block comparisons are then needed only for documents outside their group's largest cluster. A group of a
   million near duplicates has none, and texts that only share a passage are pruned by their unshared shingles.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattweave.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    run_start_mask,
    union_components,
)
from wattweave.llm.dart_minhash import compute_band_keys, compute_signatures
from wattweave.llm.groups import (
    BROADCAST_THRESHOLD_BYTES,
    build_block_pairs,
    materialize,
    with_group_aggregates,
)
from wattweave.llm.texts import (
    chunks,
    compute_shingle_hashes,
    make_text_udf,
    whole_text,
)
from wattweave.operators.components import connected_components
from wattweave.operators.joins import lookup_join

JACCARD_THRESHOLD = 0.8
# The false negative rate (no band in common) is 0.00006 at similarity 0.8 and 3e-11 at similarity 0.9.
N_BANDS, BAND_ROWS = 32, 6
BLOCK_SHINGLES = 400_000

# Minimum shingle count charged per text when sizing blocks. This also bounds the number of texts in a block.
_MIN_DOC_LOAD = 500
_COLUMNS_PER_BATCH = 1024


def find_duplicate_clusters(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_bands: int = N_BANDS,
    band_rows: int = BAND_ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster (``class_id``) and whether it is the representative (``kept``).

    Clusters are connected components of the similarity graph, identified by their smallest id. Comparison ignores
    case and differences in ASCII whitespace. A text with fewer than five words is a single shingle, so null, empty
    and blank texts form one cluster. ``threshold`` is inclusive. Rows with the same id are treated as one document,
    which can match on any of its texts. Rows with a null id are dropped. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), whole_text("text").alias("text")
    )
    sketches = materialize(
        texts.withColumn("sketch", _minhash_sketch("text", n_bands, band_rows)).select(
            "doc_id", "sketch.*"
        )
    )
    exact_edges = _with_pivot_id(
        sketches.select("doc_id", "digest.*"), ["high", "low"]
    ).select("doc_id", "pivot")
    unique_sketches = sketches.groupBy("digest", "load", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    buckets = _with_pivot_id(
        unique_sketches.select("doc_id", "load", explode("bands").alias("band")),
        ["band"],
    )
    members = materialize(
        buckets.groupBy("pivot", "doc_id").agg(F.max("load").alias("load"))
    )
    texts = _materialize_member_texts(members, texts)

    n_blocks = ceil(F.sum("load") / block_shingles).alias("n_blocks")
    sized_members = with_group_aggregates(
        members, ["pivot"], n_blocks, spread_by="doc_id"
    )
    blocks = sized_members.withColumn(
        "block", _assign_blocks(col("doc_id") != col("pivot"), "n_blocks")
    )
    edges = _link_similar_texts(
        blocks.select("doc_id", "pivot", "block").join(texts, "doc_id"),
        ["pivot", "block"],
        threshold,
    )
    roots = connected_components(edges.union(exact_edges))

    unresolved = _find_unresolved_members(
        sized_members.filter(col("n_blocks") > 1).drop("n_blocks"), roots
    )
    if not unresolved.isEmpty():
        texts = _materialize_member_texts(unresolved, texts)
        # The work is linear if the members outside the largest cluster fit in one block, so prefilter only if they don't.
        exceeds_block = col("outside_load") > block_shingles
        small_groups = unresolved.filter(~exceeds_block)
        large_groups = unresolved.filter(exceeds_block)
        candidates = (
            small_groups
            if large_groups.isEmpty()
            else small_groups.union(
                _filter_by_shingle_overlap(large_groups, texts, threshold)
            )
        )
        block_pairs = build_block_pairs(candidates, ["pivot"], "doc_id", block_shingles)
        edges = materialize(
            _link_similar_texts(
                block_pairs.join(texts, "doc_id"),
                ["pivot", "low", "high"],
                threshold,
                node="root",
            )
        )
        roots = roots if edges.isEmpty() else connected_components(edges.union(roots))

    doc_ids = sketches.select("doc_id").distinct()
    clusters = doc_ids.join(roots, col("doc_id") == col("node"), "left")
    return clusters.select(
        "doc_id",
        coalesce("root", "doc_id").alias("class_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``find_duplicate_clusters``, with all its columns.

    If several rows have that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    representatives = docs.join(
        find_duplicate_clusters(docs, threshold).filter("kept"), "doc_id", "left_semi"
    )
    rows = representatives.select(
        "doc_id", struct(*[f"`{name}`" for name in docs.columns]).alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("number", row_number).filter(col("number") == 1).select("row.*")
    )
    return deduplicated.union(docs.filter(isnull("doc_id")))


def pairwise_weighted_jaccard(multisets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of all pairs of multisets as a strictly upper triangular matrix."""
    sizes = np.fromiter(map(len, multisets), np.int64)
    tokens = np.concatenate([_multiset_to_set(multiset) for multiset in multisets])
    order = np.argsort(tokens, kind="stable")
    is_run_start = run_start_mask(tokens[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_idx = np.repeat(np.arange(len(multisets)), sizes)[order][is_shared]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    overlap = np.zeros((len(multisets), len(multisets)))
    batch_starts = np.flatnonzero(run_start_mask(col_idx // _COLUMNS_PER_BATCH))[1:]
    for rows, columns in zip(
        np.split(row_idx, batch_starts),
        np.split(col_idx % _COLUMNS_PER_BATCH, batch_starts),
        strict=True,
    ):
        active_rows = np.flatnonzero(np.bincount(rows))
        incidence = np.zeros((len(active_rows), _COLUMNS_PER_BATCH), np.float32)
        incidence[np.searchsorted(active_rows, rows), columns] = 1
        overlap[np.ix_(active_rows, active_rows)] += incidence @ incidence.T
    return np.triu(overlap / (sizes[:, None] + sizes - overlap), 1)


def _multiset_to_set(multiset: np.ndarray) -> np.ndarray:
    """Convert a sorted multiset to a set by mapping each occurrence of an element to a distinct value."""
    return (
        multiset
        + (np.arange(len(multiset)) - np.searchsorted(multiset, multiset)).astype(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )


def _minhash_sketch(text_col: str, n_bands: int, band_rows: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = compute_shingle_hashes(texts)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingles)), np.int64
        )
        signatures = [
            compute_signatures(shingles[start : start + 512], n_bands * band_rows)
            for start in range(0, len(shingles), 512)
        ]
        bands = np.concatenate(
            [compute_band_keys(batch, n_bands) for batch in signatures]
        )
        columns = {
            "digest": pa.StructArray.from_arrays(
                [digests[::2], digests[1::2]], ["high", "low"]
            ),
            "load": np.fromiter(map(len, shingles), np.int64).clip(_MIN_DOC_LOAD),
            "bands": to_list_array(
                bands.ravel(), np.arange(len(shingles) + 1) * n_bands
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return make_text_udf(
        compute_sketches,
        "digest struct<high: long, low: long>, load long, bands array<long>",
    )(text_col)


def _with_pivot_id(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose keys occur more than once, adding the smallest ``doc_id`` per key as ``pivot``."""
    return with_group_aggregates(
        df, keys, F.min("doc_id").alias("pivot"), spread_by="doc_id", min_rows=2
    )


def _materialize_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize only the members' texts, so downstream joins do not each shuffle the full corpus."""
    ids = materialize(members.select("doc_id").distinct())
    return materialize(
        lookup_join(
            texts,
            ids,
            "doc_id",
            spread_by="text",
            how="left_semi",
            broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
        )
    )


def _assign_blocks(is_single_block: Column, n_blocks_col: str) -> Column:
    """Hash a row to one block if ``is_single_block`` is true, otherwise replicate it to every block."""
    hashed_block = array(pmod(xxhash64("pivot", "doc_id"), n_blocks_col))
    all_blocks = sequence(lit(0), col(n_blocks_col) - 1)
    return explode(when(is_single_block, hashed_block).otherwise(all_blocks))


def _link_similar_texts(
    df: DataFrame, keys: list[str], threshold: float, node: str = "doc_id"
) -> DataFrame:
    """Return edges that connect the ``node`` values of similar texts within each group of ``keys``."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        nodes, node_idx = np.unique(block[node].to_numpy(), return_inverse=True)
        shingles = [
            hashes
            for texts in block["text"].chunks
            for chunk in chunks(texts)
            for hashes in compute_shingle_hashes(chunk)
        ]
        left, right = np.nonzero(pairwise_weighted_jaccard(shingles) >= threshold)
        roots = nodes[
            union_components(np.arange(len(nodes)), node_idx[left], node_idx[right])
        ]
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})

    return (
        df.distinct()
        .groupBy(*keys)
        .applyInArrow(find_block_edges, "node long, root long")
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-cluster groups with their ``root``, flagging those outside the group's largest cluster."""
    labeled = members.join(roots, col("doc_id") == col("node"), "left")
    labeled = materialize(
        labeled.select(
            "pivot", "doc_id", "load", coalesce("root", "doc_id").alias("root")
        )
    )
    clusters = labeled.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    largest_root = F.max(struct("load", "root"))["root"]
    outside_load = F.sum("load") - F.max("load")
    groups = clusters.groupBy("pivot").agg(
        largest_root.alias("main"), outside_load.alias("outside_load")
    )
    groups = materialize(groups.filter(col("outside_load") > 0))
    unresolved = lookup_join(
        labeled,
        groups,
        "pivot",
        spread_by="doc_id",
        how="inner",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )
    return unresolved.select(
        *labeled.columns,
        "outside_load",
        (col("root") != col("main")).alias("is_outsider"),
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to possibly match a text in one of them.

    Two similar texts with a and b shingles have at least ``threshold * max(a, (a + b) / (1 + threshold))`` in common.
    """

    def tokenize(chunk: pa.Array) -> pa.Array:
        return pa.array(
            [
                _multiset_to_set(hashes).view(np.int64)
                for hashes in compute_shingle_hashes(chunk)
            ],
            pa.list_(pa.int64()),
        )

    member_texts = (
        members.select("doc_id", "root").distinct().join(texts, "doc_id").distinct()
    )
    token = explode(make_text_udf(tokenize, "array<long>")("text")).alias("token")
    doc_tokens = materialize(
        member_texts.withColumn("variant", F.hash("text")).select(
            "doc_id", "variant", "root", token
        )
    )
    is_shared = (F.min("root") != F.max("root")).alias("is_shared")
    repeated_tokens = with_group_aggregates(
        doc_tokens, ["token"], is_shared, spread_by="doc_id", min_rows=2
    )
    counts = [
        count_if(isnull("is_shared")).alias("size"),
        count_if("is_shared").alias("n_shared"),
    ]
    sizes = materialize(
        doc_tokens.unionByName(repeated_tokens, allowMissingColumns=True)
        .groupBy("doc_id", "variant")
        .agg(*counts)
    )
    max_size = col("n_shared") / threshold + 1e-6
    candidates = members.join(sizes.filter(col("size") <= max_size), "doc_id")
    candidates = with_group_aggregates(
        candidates,
        ["pivot"],
        F.min("size").alias("least"),
        spread_by="doc_id",
        min_rows=2,
    )
    return materialize(
        candidates.filter(
            (col("size") + col("least")) / (1 + threshold) <= max_size
        ).select(members.columns)
    )

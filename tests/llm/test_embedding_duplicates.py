import math

import numpy as np
import pytest

from tests.helpers import make_df, collect_sorted
from wattweave.llm.embedding_duplicates import (
    Cells,
    iter_candidate_pairs,
    find_duplicate_components,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency, labels = unit_vectors @ unit_vectors.T >= 0.9, np.arange(len(matrix))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return [
        (row, int(adjacency[row].sum()) - 1, int(labels[row]), bool(labels[row] == row))
        for row in range(len(matrix))
    ]


def generate_clustered_vectors():
    """Generate loose clusters with many cosine similarities near 0.9, plus a near- and an exact-duplicate cluster."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(200, 24))
    loose_vectors = centroids[rng.integers(0, 200, 1200)] + rng.normal(
        0, 0.35, (1200, 24)
    )
    return rng.permutation(
        [
            *loose_vectors,
            *centroids[0] + rng.normal(0, 0.02, (500, 24)),
            *[loose_vectors[5]] * 300,
        ]
    )


@pytest.mark.parametrize(
    "options", [{"block_rows": 100}, {"block_rows": 300, "miss_probability": 0}]
)
def test_link_counts_and_components_match_brute_force(options):
    matrix = generate_clustered_vectors()
    components_df = find_duplicate_components(
        make_df(VECTORS_SCHEMA, enumerate(matrix.tolist())).repartition(3), **options
    )
    assert collect_sorted(components_df) == brute_force_components(matrix)


def test_counts_links_in_dense_cluster_without_all_pairs_comparison():
    rng = np.random.default_rng(2)
    centroid, orthogonal = np.eye(64)[:2]
    cluster = centroid + rng.normal(0, 0.01, (45_000, 64))
    boundary_vector = 0.903 * centroid + 0.43 * orthogonal
    matrix = np.vstack([boundary_vector, cluster, rng.normal(size=(3000, 64))])
    is_linked = (
        cluster
        @ boundary_vector
        / np.linalg.norm(cluster, axis=1)
        / np.linalg.norm(boundary_vector)
        >= 0.9
    )
    actual = collect_sorted(
        find_duplicate_components(make_df(VECTORS_SCHEMA, enumerate(matrix.tolist())))
    )
    assert 0.1 < is_linked.mean() < 0.9
    assert [row[1] for row in actual] == [
        is_linked.sum(),
        *(44_999 + is_linked),
        *[0] * 3000,
    ]
    assert sum(is_kept for *_, is_kept in actual) == 3001


def test_bounds_prune_most_pairs_without_false_negatives():
    vectors = generate_clustered_vectors()[:1500]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    candidates = {
        pair
        for batch in iter_candidate_pairs(vectors, range(1500), range(1500), 0.9)
        for pair in zip(*batch, strict=True)
    }
    true_pairs = set(
        zip(*np.nonzero(np.triu(vectors @ vectors.T, 1) >= 0.9), strict=True)
    )
    assert (
        true_pairs <= candidates and len(candidates - true_pairs) < 0.01 * 1500**2 / 2
    )


def test_table_count_grows_only_about_5x_for_1000x_vectors():
    n_tables_small, n_tables_large = (
        Cells.sized_for(n_blocks, 0.9, 1e-6).n_tables for n_blocks in (2**10, 2**20)
    )
    assert n_tables_large <= 5.2 * n_tables_small


def test_handles_invalid_vectors_ties_duplicate_rows_and_column_name_collisions():
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    # The first two have a cosine similarity of exactly 0.9; the next two would overflow and underflow when squared.
    valid = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0, 1.0, 0.0],
    ]
    rows = [*enumerate(invalid + valid), (8, valid[0]), (None, valid[0])]
    vectors_df = make_df(
        f"{VECTORS_SCHEMA}, node string, n_links int", [(*row, "x", 7) for row in rows]
    )
    expected_valid = [
        (8, 1, 8, True),
        (9, 1, 8, False),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
    ]
    assert (
        collect_sorted(find_duplicate_components(vectors_df))
        == [(vec_id, 0, vec_id, True) for vec_id in range(8)] + expected_valid
    )
    assert collect_sorted(find_duplicate_components(vectors_df.limit(0))) == []

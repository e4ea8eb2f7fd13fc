import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.costs import recorded_stages
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    load_sample_rows,
    get_shingles,
    words,
)
from wattweave.llm import queries
from wattweave.llm.arrays import mix64
from wattweave.llm.dart_minhash import compute_signatures
from wattweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    pairwise_weighted_jaccard,
)
from wattweave.llm.texts import compute_shingle_hashes


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    """Return each text's cluster id by comparing all pairs that share a shingle."""
    multisets, inverted_index, cluster_ids = (
        [Counter(get_shingles(text)) for text in texts],
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_id, multiset in enumerate(multisets):
        for shingle in multiset:
            inverted_index[shingle].append(doc_id)
    for i, j in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(multisets[i], multisets[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def get_cluster_ids(texts, **options):
    return [
        cluster_id
        for _, cluster_id, _ in collect_sorted(
            find_duplicate_clusters(make_docs_df(texts), **options)
        )
    ]


def make_multiset(weights):
    return np.sort(np.repeat(mix64(np.arange(len(weights), dtype=np.uint64)), weights))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([1000, 1], [300, 5]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3, 1] * 9000, [2, 2] * 9000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    signature_a, signature_b = compute_signatures(
        [make_multiset(one), make_multiset(other)], 4096
    )
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batching():
    multisets = [
        make_multiset(random.Random(seed).choices([0, 1, 1, 7], k=seed * 5) + [1])
        for seed in range(80)
    ]
    batched = compute_signatures(multisets, 192)
    assert batched.all() and np.array_equal(
        batched, [compute_signatures([multiset], 192)[0] for multiset in multisets]
    )


def test_pairwise_weighted_jaccard_is_exact():
    word_pool = ["a", "B", "b", "c", "long" * 5, "é"]
    texts = [
        " ".join(random.Random(seed).choices(word_pool, k=seed * 400))
        for seed in range(9)
    ]
    similarities = pairwise_weighted_jaccard(compute_shingle_hashes(pa.array(texts)))
    for i, j in combinations(range(len(texts)), 2):
        assert similarities[i, j] == weighted_jaccard(
            Counter(get_shingles(texts[i])), Counter(get_shingles(texts[j]))
        )


def test_threshold_is_inclusive_and_clustering_is_transitive():
    words_a, words_b = words(129, 1), words(104, 2)
    # Shingle counts: 80, 100 and 125 from words_a; 79 and 100 from words_b.
    texts = [words_a[:84], words_a[:104], words_a, words_b[:83], words_b]
    assert get_cluster_ids(list(map(" ".join, texts))) == [0, 0, 0, 3, 4]


@pytest.mark.parametrize("block_shingles", [1000, 3000])
def test_clusters_match_brute_force_when_groups_are_split_into_blocks(block_shingles):
    rng = random.Random(3)
    base_words = words(100, 4)
    passage = generate_text(100, 5)

    def make_variant(n_edits):
        edit_positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_variant(rng.randint(1, 4)) for _ in range(120)]
    texts += [
        f"{passage} {generate_text(rng.randint(11, 50), seed)}"
        for seed in range(100, 200)
    ]
    texts += [text + " tail" for text in texts[::9]]
    assert get_cluster_ids(
        texts, block_shingles=block_shingles
    ) == brute_force_clusters(texts)


def test_texts_without_candidate_duplicates_are_not_shuffled(spark):
    texts = [generate_text(5000, seed) for seed in range(100)]
    texts.append(texts[0] + " tail")
    docs = make_df("doc_id long, text string", enumerate(texts))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with recorded_stages(spark) as stages:
            assert [
                cluster_id
                for _, cluster_id, _ in collect_sorted(find_duplicate_clusters(docs))
            ] == [*range(100), 0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts)) / 5


def test_clusters_match_brute_force_on_edge_case_and_very_long_texts():
    long_text = generate_text(450_000, 6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:3000],
        long_text[3000:].upper(),
    ]
    assert get_cluster_ids(texts) == brute_force_clusters(texts)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions():
    text = generate_text(50, 7)
    rows = [
        (5, text, False, 1),
        (5, text, False, 1),
        (None, text, None, 2),
        (6, text, True, 3),
        (7, None, False, 4),
    ]
    docs = make_df("doc_id long, text string, kept boolean, row int", rows)
    assert collect_sorted(find_duplicate_clusters(docs)) == [
        (5, 5, True),
        (6, 5, False),
        (7, 7, True),
    ]
    assert collect_sorted(drop_near_duplicates(docs)) == [rows[2], rows[0], rows[4]]
    assert collect_sorted(drop_near_duplicates(docs.limit(0))) == []


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_clusters(
        [row["text"] for row in load_sample_rows(sample_dir)]
    )
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample_dir), "doc_id", "class_id"
    ) == list(enumerate(expected))

import pytest
from pyspark.sql.functions import array

from tests.helpers import evaluate_expression, make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, get_shingles, words
from wattweave.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    merge_sketches,
    merge_sketches_by_key,
    estimate_jaccard,
    build_sketch,
    build_sketches,
)


def compute_sketch_estimates(text_a, text_b, k):
    sketches = make_df("a string, b string", [(text_a, text_b)]).select(
        build_sketch("a", k).alias("a"), build_sketch("b", k).alias("b")
    )
    return collect_sorted(
        sketches,
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        estimate_distinct_shingles("a", k),
    )[0]


@pytest.mark.parametrize(
    ("n_words", "k", "tolerance"), [(100, 128, 1e-12), (300_000, 2048, 0.1)]
)
def test_estimates_are_exact_for_short_texts_and_within_tolerance_for_long_texts(
    n_words, k, tolerance
):
    word_pool = words(n_words, 1)
    text_a = " ".join(word_pool[: n_words // 2] * 2)
    text_b = " ".join(word_pool[n_words // 5 :])
    set_a = set(get_shingles(text_a))
    set_b = set(get_shingles(text_b))
    expected = (
        len(set_a & set_b) / len(set_a | set_b),
        len(set_a & set_b) / len(set_a),
        len(set_a),
    )
    assert compute_sketch_estimates(text_a, text_b, k) == pytest.approx(
        expected, rel=tolerance
    )


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch():
    word_pool = words(3004, 2)
    full_sketch = evaluate_expression(
        "text string", [" ".join(word_pool)], build_sketch("text")
    )[0]
    halves_df = make_df(
        "a string, b string", [(" ".join(word_pool[:1504]), " ".join(word_pool[1500:]))]
    )
    assert collect_sorted(
        halves_df, merge_sketches(build_sketch("a"), build_sketch("b"))
    ) == [(full_sketch,)]
    rows = [
        (None, " ".join(word_pool[start : start + 104]))
        for start in range(0, 3000, 100)
    ]
    chunks_df = make_df("key string, text string", rows * 2)
    assert collect_sorted(
        merge_sketches_by_key(
            chunks_df.withColumn("hash", build_sketch("text")), ["key"], "hash"
        )
    ) == [(None, full_sketch)]


def test_fingerprints_match_iff_shingle_sets_match():
    texts = [
        *EDGE_CASE_TEXTS,
        *reversed(EDGE_CASE_TEXTS),
        "A  b\nC",
        "a b c",
        "a c b",
        "a\x00",
        "abcdefgh" * 2,
        "abcdefgh",
    ]
    fingerprints = evaluate_expression(
        "text string", texts, sketch_to_hex(build_sketch("text"))
    )
    shingle_sets = [frozenset(get_shingles(text)) for text in texts]
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(shingle_sets.index, shingle_sets)
    )


def test_multi_column_sketches_match_single_column_sketches():
    df = make_df(
        "a string, b string",
        [
            (" ".join(words(9000, seed)), text)
            for seed, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    assert collect_sorted(df.coalesce(1), build_sketches("a", "b")) == collect_sorted(
        df, array(build_sketch("a"), build_sketch("b"))
    )


def test_blank_texts_match_and_empty_input_returns_no_rows():
    assert compute_sketch_estimates(None, " ", 128) == (1, 1, 1)
    assert evaluate_expression("text string", [], build_sketch("text")) == []

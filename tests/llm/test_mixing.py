import random
import re
from collections import defaultdict

import pytest

from tests.helpers import evaluate_expression, make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS
from wattweave.llm.mixing import sample_mixture, plan_mixture, word_count

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def summarize_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.toArrow().to_pylist():
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_word_count_splits_on_ascii_whitespace_only():
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000]
    assert evaluate_expression("text string", texts, word_count("text")) == [
        len((text or "").encode().split()) for text in texts
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    # In code point order, the weights are Z=3, a=1, é=2 and null=3. Of the 1,500-word budget, Z is capped at 20.
    # The null source would then get 740, exceeding its cap of 600, so the other two split the remaining 880.
    rows = [(1, "Z", 10), (2, "a", 300), (3, "é", 390), (4, None, 300)]
    targets = [
        target
        for _, target in collect_sorted(
            plan_mixture(make_df(DOC_SIZES_SCHEMA, rows)), "doc_id", "target"
        )
    ]
    assert targets == pytest.approx([20, 880 / 3, 1760 / 3, 600])


@pytest.mark.parametrize("fan_in", [8, 256])
def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    fan_in,
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 5 + list("abcdef") + [None]), rng.randrange(200))
        for doc_id in range(3000)
    ]
    plan_df = plan_mixture(make_df(DOC_SIZES_SCHEMA, rows), fan_in=fan_in)
    for docs in summarize_by_source(plan_df).values():
        assert (
            abs(sum(doc["taken"] for doc in docs) - docs[0]["target"])
            <= max(doc["size"] for doc in docs) / 2 + 0.01
        )
        assert all(
            abs(doc["copies"] - doc["target"] / doc["source_size"]) < 1
            for doc in docs
            if doc["size"]
        )
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mixture(
            make_df(DOC_SIZES_SCHEMA, rows[::-1]).repartition(7), fan_in=fan_in
        )
    )
    assert not re.search(
        "Python|Arrow|Pandas", plan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sampling_probability_is_independent_of_document_size():
    rows = [(doc_id, "only", (1, 30, 1000)[doc_id % 3]) for doc_id in range(18_000)]
    docs = summarize_by_source(
        plan_mixture(make_df(DOC_SIZES_SCHEMA, rows), total_share=0.3)
    )["only"]
    for size in (1, 30, 1000):
        assert sum(
            doc["copies"] for doc in docs if doc["size"] == size
        ) / 6000 == pytest.approx(0.3, abs=0.02)


def test_sources_missing_from_weights_table_are_not_sampled():
    weights_df = make_df(
        "source string, weight double", [("a", 1.0), (None, 2.0), ("unused", 5.0)]
    )
    plan_df = plan_mixture(
        make_df(
            DOC_SIZES_SCHEMA,
            [(1, "a", 10), (2, None, 10), (3, "b", 10), (4, "a", None)],
        ),
        weights_df,
        total_share=1,
    )
    assert collect_sorted(plan_df, "doc_id", "taken") == [
        (1, 10),
        (2, 20),
        (3, 0),
        (4, 0),
    ]


def test_handles_nulls_duplicate_rows_and_column_name_collisions():
    rows = [
        (None, "one two", None, 7),
        (1, "three", "a", 8),
        (1, "three", "a", 8),
        (2, None, "a", 9),
        (3, "", "b", 9),
    ]
    docs = make_df("doc_id long, text string, source string, copies int", rows)
    assert (
        collect_sorted(sample_mixture(docs, total_share=2))
        == [rows[0]] * 2 + [rows[1]] * 4
    )
    assert collect_sorted(sample_mixture(docs.limit(0))) == []

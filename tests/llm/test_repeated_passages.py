import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    load_sample_rows,
)
from wattweave.llm import queries
from wattweave.llm.repeated_passages import with_repeat_spans, drop_repeated_passages
from wattweave.llm.run_length_index import RunLengthIndex


def brute_force_dedup(texts, window):
    """Return each text's duplicate spans and retained bytes, using a set of all previously seen windows."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                span_start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["stop"] >= start
                    else start
                )
                spans.append({"start": span_start, "stop": start + window})
            seen.add(data[start : start + window])
        retained_bytes = bytearray(data)
        for span in reversed(spans):
            del retained_bytes[span["start"] : span["stop"]]
        results.append({"spans": spans, "kept": bytes(retained_bytes)})
    return results


def collect_dedup_results(texts, **options):
    return [
        result
        for _, result in collect_sorted(
            with_repeat_spans(make_docs_df(texts), **options), "doc_id", "repeats"
        )
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("\0ab", max_size=25).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_match_brute_force_over_smaller_suffixes(strings):
    text = [symbol for string in strings for symbol in (*string, -1)]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    lengths, sources = RunLengthIndex(strings).matching_statistics()
    for position, suffix in enumerate(suffixes):
        smaller_suffixes = [
            suffixes[other]
            for other in range(len(text))
            if text[other:] < text[position:]
        ]
        assert lengths[position] == max(
            (
                len(os.path.commonprefix([suffix, candidate]))
                for candidate in smaller_suffixes
            ),
            default=0,
        )
        assert not lengths[position] or suffixes[sources[position]].startswith(
            suffix[: lengths[position]]
        )


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(300, 1).encode()
    assert (
        len(RunLengthIndex([text] * 100).end_samples)
        <= len(RunLengthIndex([text]).end_samples) + 2
    )


def test_match_requires_full_window_within_one_document():
    passage = generate_text(60, 1).replace("é", "e")[:200]
    texts = [
        passage[:100],
        passage[100:],
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        passage[50:150],
        passage,
    ]
    expected = [
        passage[:100],
        passage[100:],
        f"<{passage[:99]}>",
        ">",
        passage[50:150],
        "",
    ]
    assert [
        result["kept"].decode() for result in collect_dedup_results(texts)
    ] == expected


@pytest.mark.parametrize(
    "options", [{"window": 100}, {"window": 100, "group_bytes": 900}, {"window": 9}]
)
def test_dedup_matches_brute_force_on_spliced_and_edge_case_texts(options):
    rng = random.Random(2)
    passages = [generate_text(45, seed) for seed in range(8)]
    fragments = [
        [rng.choice(passages)[rng.randrange(90) :] for _ in range(rng.randint(1, 4))]
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map("".join, fragments),
        *EDGE_CASE_TEXTS,
        "a" * 100,
        "xyz" * 34,
        "q" * 101,
    ]
    assert collect_dedup_results(texts, **options) == brute_force_dedup(
        texts, options["window"]
    )


def test_dedup_matches_brute_force_on_very_long_and_periodic_texts():
    long_text = generate_text(60_000, 3)
    texts = [
        long_text,
        "z" * 500_000,
        long_text[1000:] + long_text[:5000],
        "abcdefg" * 20_000,
    ]
    assert collect_dedup_results(texts) == brute_force_dedup(texts, 100)


def test_detects_self_overlapping_repeats_in_short_periodic_texts():
    rng = random.Random(9)
    patterns = [
        "".join(rng.choices("abcdefghijklmnop", k=period))
        for period in range(1, 100)
        for _ in range(3)
    ]
    texts = [
        (pattern * 102)[: len(pattern) + 99 + i % 3]
        for i, pattern in enumerate(patterns)
    ]
    assert collect_dedup_results(texts) == brute_force_dedup(texts, 100)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions():
    passage = generate_text(40, 4)
    rows = [(1, passage, "a", 1), (1, passage, "a", 1), (None, f"{passage}!", "b", 2)]
    rows += [(2, passage, "c", 3), (3, None, "d", 4)]
    docs_df = make_df("doc_id long, text string, repeats string, row int", rows)
    assert collect_sorted(drop_repeated_passages(docs_df)) == [
        (None, "!", "b", 2),
        rows[0],
        rows[1],
        rows[4],
    ]
    assert collect_sorted(drop_repeated_passages(docs_df.limit(0))) == []


def test_heavily_duplicated_row_is_treated_as_one_document(spark):
    passage = generate_text(40, 7)
    other_passage = generate_text(150, 8)
    skewed_df = spark.range(20_000, numPartitions=9).select(
        lit(1), lit(f"{passage}|{other_passage}")
    )
    counts_df = (
        drop_repeated_passages(
            make_docs_df([passage, None, f"{other_passage}!"]).union(skewed_df)
        )
        .groupBy("doc_id", "text")
        .count()
    )
    assert set(collect_sorted(counts_df)) == {
        (0, passage, 1),
        (1, None, 1),
        (1, f"|{other_passage}", 20_000),
        (2, "!", 1),
    }


def test_passage_is_retained_once_when_two_texts_share_an_id():
    passage = generate_text(40, 5)
    docs_df = make_df(
        "doc_id long, text string", [(1, f"<{passage}"), (1, f">{passage}")]
    )
    assert sorted(
        len(text) for _, text in collect_sorted(drop_repeated_passages(docs_df))
    ) == [1, len(passage) + 1]


def test_dedup_respects_utf8_character_boundaries():
    passage = generate_text(40, 6)
    # In UTF-8, "é" shares its last byte with "©" and its first byte with "è".
    assert collect_sorted(
        drop_repeated_passages(make_docs_df([f"é{passage}é", f"©{passage}è"]))
    )[1] == (1, "©è")


def test_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = load_sample_rows(sample_dir)
    expected = [
        (
            row["doc_id"],
            n_bytes := len(row["text"].encode()),
            n_bytes - len(result["kept"]),
            len(result["spans"]),
        )
        + (hashlib.sha256(result["kept"]).hexdigest(),)
        for row, result in zip(
            rows, brute_force_dedup([row["text"] for row in rows], 100), strict=True
        )
    ]
    assert collect_sorted(queries.repeated_passage_cuts(spark, sample_dir)) == expected

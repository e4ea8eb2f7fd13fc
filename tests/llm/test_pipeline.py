"""Tests for each pipeline stage, using a corpus with injected synthetic duplicates and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import DOCUMENTS_SCHEMA, load_sample_rows
from wattweave.llm.groups import materialize

# These names deliberately collide with columns that the stages use internally.
EXTRA_COLUMNS_SCHEMA = "row int, found string, kept boolean, repeats int, others int, copies int, size int, tokens map<int, int>"
EXTRA_VALUES = (1, "x", False, 2, 3, 4, 5, [(6, 7)])


@pytest.fixture(scope="module")
def texts(sample_dir):
    vocab = " ".join(
        row["text"] for row in load_sample_rows(sample_dir) if row["lang"] == "en"
    ).split()
    vocab = list(dict.fromkeys(word for word in vocab if word.isalpha()))
    originals = {
        doc_id: " ".join(vocab[doc_id * 200 : doc_id * 200 + 200])
        for doc_id in range(20)
    }
    passage = " ".join(originals[3].split()[50:110])
    duplicates = {
        20: originals[0],
        21: f"{originals[1]} the end",
        22: " ".join([*vocab[5000:5100], passage, *vocab[5100:5200]]),
    }
    edge_cases = {
        23: None,
        24: "",
        25: "12 345",
        26: " ".join(vocab[6000:]),
        None: " ".join(vocab[5500:5600]),
    }
    return originals | duplicates | edge_cases


@pytest.fixture(scope="module")
def results(spark, sample_dir, texts):
    rows = [
        (doc_id, text, "en" if doc_id else None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    french_rows = [row for row in load_sample_rows(sample_dir) if row["lang"] == "fr"]
    rows += [(100 + row["doc_id"], row["text"], "fr", "web", 0) for row in french_rows]
    docs = make_df(
        f"{DOCUMENTS_SCHEMA}, {EXTRA_COLUMNS_SCHEMA}",
        [(*row, *EXTRA_VALUES) for row in [*rows, rows[2]]],
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
        stage_outputs[name] = docs.filter("doc_id is null or doc_id < 100")
    return stage_outputs


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_sorted(df, "doc_id"))


def test_language_filter_drops_only_undetermined_texts(results, texts):
    assert ids(results["language_id"]) == Counter([*texts.keys() - {23, 24, 25}, 2])


def test_near_dedup_keeps_one_row_per_cluster(results, texts):
    assert ids(results["minhash_near_dedup"]) == Counter(
        texts.keys() - {20, 21, 23, 24, 25}
    )


def test_passage_dedup_removes_only_later_occurrence(results, texts):
    rows = collect_sorted(results["suffix_array_dedup"], "doc_id", "text", "n_chars")
    assert [
        (doc_id, len(text.split())) for doc_id, text, _ in rows if text != texts[doc_id]
    ] == [(22, 199)]
    assert all(n_chars == len(text) for _, text, n_chars in rows)


def test_mixing_upsamples_rows_and_preserves_extra_columns(results):
    assert set(ids(results["source_mixing"]).values()) == {1, 2}
    input_rows = collect_sorted(results["suffix_array_dedup"])
    assert all(
        row in input_rows and row[5:] == EXTRA_VALUES
        for row in collect_sorted(results["source_mixing"])
    )


def test_every_sampled_row_is_encoded_and_round_trips(results):
    assert ids(results["byte_bpe"].filter("round_trips and n_tokens > 0")) == ids(
        results["source_mixing"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

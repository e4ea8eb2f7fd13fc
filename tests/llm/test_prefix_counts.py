import random

import pytest
from pyspark.sql.functions import array
from tokenizers import Tokenizer

from tests.helpers import evaluate_expression, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, load_sample_rows
from wattweave.llm import queries
from wattweave.llm.prefix_counts import (
    PrefixCounter,
    max_chars_within_budget,
    prefix_token_counts,
    total_tokens,
)
from wattweave.llm.vocabularies import read_vocabulary, vocabulary_path

COMBINING_CHARS = "̣́̇ᅡᆫ"


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def n_tokens(path):
    tokenizer = Tokenizer.from_str(read_vocabulary(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_random_texts(count, excluded_chars=""):
    rng = random.Random(1)
    parts = [
        part
        for text in EDGE_CASE_TEXTS[1:-2]
        for part in (*text, *text.split(" "))
        if not set(part) & set(excluded_chars)
    ]
    return ["".join(rng.choices(parts, k=15)) for _ in range(count)]


def test_prefix_counts_match_reference_tokenizer(path, n_tokens, sample_dir):
    texts = [
        text for text in EDGE_CASE_TEXTS if not set(text or "") & set(COMBINING_CHARS)
    ] * 2 + generate_random_texts(1000, COMBINING_CHARS)
    texts += [row["text"][:300] for row in load_sample_rows(sample_dir)[:20]]
    expected = [
        [n_tokens(text[: end + 1]) for end in range(len(text or ""))] for text in texts
    ]
    assert (
        evaluate_expression("text string", texts, prefix_token_counts("text", path))
        == expected
    )


def test_total_tokens_match_reference_on_unnormalized_and_very_long_texts(
    path, n_tokens
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(3000),
        generate_text(40_000, 1).replace(" ", ""),
        "a" * 100_001,
        "é" * 20_000,
    ]
    assert evaluate_expression(
        "text string", texts, total_tokens(prefix_token_counts("text", path))
    ) == list(map(n_tokens, texts))


def test_finds_longest_prefix_within_token_budget(path, n_tokens):
    text = "Unbelievable international photographers aren't ready "
    budgets = range(10)
    counts = prefix_token_counts("text", path)
    actual = evaluate_expression(
        "text string",
        [text, None],
        array([max_chars_within_budget(counts, budget) for budget in budgets]),
    )
    assert actual == [
        [
            max(end for end in range(len(text) + 1) if n_tokens(text[:end]) <= n)
            for n in budgets
        ],
        [0] * 10,
    ]


def test_empty_input_returns_no_rows(path):
    assert (
        evaluate_expression("counts string", [], prefix_token_counts("counts", path))
        == []
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(read_vocabulary(vocabulary_path("byte_bpe_50k.json")))


def test_token_counts_match_reference_on_sample_data(spark, sample_dir, n_tokens):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := n_tokens(row["text"]),
            count > 2048,
        )
        for row in load_sample_rows(sample_dir)
    ]
    assert (
        collect_sorted(
            queries.token_counts(spark, sample_dir).drop("chars_within_limit")
        )
        == expected
    )

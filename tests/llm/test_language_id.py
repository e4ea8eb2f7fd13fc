import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import evaluate_expression, make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows, words
from wattweave.llm import queries
from wattweave.llm.language_id import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_language,
    filter_unambiguous_language,
)

LABELLED_SCHEMA = "text string, lang string"
# Seven synthetic languages with the same alphabet but different vocabularies.
LEXICONS = {f"l{i}": words(150, i) for i in range(7)}


def generate_sentence(lang, n_words, seed):
    return " ".join(random.Random(seed).choices(LEXICONS[lang], k=n_words))


TRAINING_ROWS = [
    (generate_sentence(lang, 80, seed), lang) for lang in LEXICONS for seed in range(25)
]


@pytest.fixture(scope="module")
def model():
    return fit_language_model(
        make_df(
            LABELLED_SCHEMA,
            [*TRAINING_ROWS, (None, "l0"), ("123", "digits"), ("unlabelled", None)],
        )
    )


def predict_languages(texts, model, **options):
    return evaluate_expression(
        "text string", texts, identify_language("text", model, **options)
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 15, 16, 17, 100])
def test_min_hamming_distance_is_at_least_half_the_codeword_length(n_languages):
    codebook = codewords(n_languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )


def test_decode_corrects_three_bit_errors(model):
    for flipped_bits in combinations(range(model.codewords.shape[1]), 3):
        margins = 4.0 * model.codewords
        margins[:, flipped_bits] *= -1
        assert model.decode(margins).argmax(axis=1).tolist() == list(range(7))


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform_model, weighted_model = (
        LanguageModel(("a", "b"), codebook, None, np.array([row, row]))
        for row in ([0.5, 0.5], [0.8, 0.2])
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


def test_classifies_unseen_texts(model):
    assert model.languages == tuple(LEXICONS)
    results = predict_languages(
        [generate_sentence(lang, 20, 99) for lang in LEXICONS], model
    )
    assert [(result["lang"], result["ambiguous"]) for result in results] == [
        (lang, False) for lang in LEXICONS
    ]


def test_very_long_text_is_not_truncated(model):
    assert (
        predict_languages(
            [
                generate_sentence("l0", 30_000, 1)
                + " "
                + generate_sentence("l1", 150_000, 2)
            ],
            model,
        )[0]["lang"]
        == "l1"
    )


def test_even_mix_of_two_languages_is_ambiguous(model):
    mixed_texts = [
        generate_sentence("l0", n_words, 1)
        + " "
        + generate_sentence("l1", 1000 - n_words, 2)
        for n_words in range(0, 1001, 5)
    ]
    ambiguous_splits = [
        5 * i
        for i, result in enumerate(predict_languages(mixed_texts, model))
        if result["ambiguous"]
    ]
    assert (
        ambiguous_splits and 350 < min(ambiguous_splits) <= max(ambiguous_splits) < 650
    )


def test_only_texts_without_letters_are_undetermined(model):
    for text, result in zip(
        EDGE_CASE_TEXTS, predict_languages(EDGE_CASE_TEXTS, model), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert result["lang"] in LEXICONS and 0 < result["score"] <= 1
        else:
            assert result == {"lang": "und", "score": 0.0, "ambiguous": True}


def test_fit_is_invariant_to_duplicates_row_order_and_partitioning(model):
    assert np.array_equal(
        fit_language_model(
            make_df(
                LABELLED_SCHEMA, TRAINING_ROWS[::-1] + TRAINING_ROWS[:9]
            ).repartition(5)
        ).weights,
        model.weights,
    )


def test_very_long_text_does_not_dominate_training_sample():
    model = fit_language_model(
        make_df(
            LABELLED_SCHEMA,
            [*TRAINING_ROWS, (generate_sentence("l0", 2_000_000, 1), "l0")],
        ),
        max_passages=400,
    )
    assert [
        result["lang"]
        for result in predict_languages(
            [generate_sentence(lang, 20, 99) for lang in LEXICONS], model
        )
    ] == list(LEXICONS)


def test_filter_preserves_duplicate_rows_and_columns_with_colliding_names(model):
    valid_row = (generate_sentence("l3", 30, 5), None, 1)
    docs = make_df(
        "text string, found string, row int",
        [valid_row, valid_row, (None, "x", 2), ("42", "y", 3)],
    )
    assert collect_sorted(filter_unambiguous_language(docs, model)) == [
        valid_row,
        valid_row,
    ]
    assert collect_sorted(filter_unambiguous_language(docs.limit(0), model)) == []


@pytest.mark.parametrize(
    ("rows", "lang", "score"), [([], "und", 0.0), ([("some words", "en")], "en", 1.0)]
)
def test_model_with_zero_or_one_language_does_not_flag_ambiguity(rows, lang, score):
    assert predict_languages(
        ["text"], fit_language_model(make_df(LABELLED_SCHEMA, rows))
    ) == [{"lang": lang, "score": score, "ambiguous": False}]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows(sample_dir)}
    rows = collect_sorted(
        queries.document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean([lang == labels[doc_id] for doc_id, held_out, lang in rows if held_out])
        > 0.97
    )

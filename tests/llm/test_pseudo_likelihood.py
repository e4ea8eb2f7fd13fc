import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, load_sample_rows, words
from wattweave.llm import queries
from wattweave.llm.pseudo_likelihood import fit_masked_model, score_documents
from wattweave.llm.window_network import WindowNetwork

LEXICON = sorted(set(words(60, 1)))


def generate_markov_text(count, seed):
    """Generate tokens from a Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    index = rng.randrange(len(LEXICON))
    return [
        LEXICON[index := (index + rng.choice([1, 7])) % len(LEXICON)]
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model():
    texts = [" ".join(generate_markov_text(500, seed)) for seed in range(400)]
    return fit_masked_model(
        make_docs_df([*texts, *EDGE_CASE_TEXTS, texts[0]]), mask_rate=1.0
    )


def score_texts(texts, model):
    docs_df = make_docs_df(texts).withColumns(
        {colliding_col: lit("other") for colliding_col in ("perplexity", "row", "word")}
    )
    return (
        score_documents(docs_df, model)
        .toArrow()
        .sort_by("doc_id")
        .drop_columns("doc_id")
        .to_pylist()
    )


def test_window_probabilities_sum_to_one(model):
    predictor = model.predictor
    window = predictor.network.windows(
        *predictor.tokenise(pa.array([" ".join(generate_markov_text(5, 1))]))
    )[:, [2]]
    vocab_ids = np.arange(len(predictor.ids))
    log_probs = predictor.network.log_probabilities(
        window.repeat(len(vocab_ids), 1), vocab_ids
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, 1e-5)


def test_training_step_matches_numerical_gradient():
    initial_network = WindowNetwork.from_counts(
        np.arange(200.0, 0, -1), radius=2, width=5
    )
    ids = np.random.default_rng(1).integers(0, 200, 300)
    windows = initial_network.windows(ids, np.array([0, 100, 300]))
    weights = initial_network.weights.astype(np.float64)
    updated_network = replace(initial_network, weights=weights.copy())
    updated_network.learn(windows, ids, np.full(weights.shape, 1e12), rate=1e6)
    direction = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
    perturbed_networks = (
        replace(initial_network, weights=weights + sign * direction) for sign in (1, -1)
    )
    log_prob_plus, log_prob_minus = (
        network.log_probabilities(windows, ids).sum() for network in perturbed_networks
    )
    assert ((updated_network.weights - weights) * direction).sum() == pytest.approx(
        (log_prob_plus - log_prob_minus) / 2, rel=1e-3
    )


def test_bidirectional_context_beats_unidirectional_bound_on_unseen_text(model):
    tokens = generate_markov_text(400, 1000)
    original, shuffled = score_texts(
        [" ".join(tokens), " ".join(random.Random(1).sample(tokens, 400))], model
    )
    assert original["perplexity"] < 1.9 and shuffled["perplexity"] > 50


def test_log_likelihood_is_sum_over_individually_masked_tokens(model):
    tokens = [*generate_markov_text(30, 5), "unseen", "?!"]
    total = 0
    predictor = model.predictor
    network = model.predictor.network
    for position in range(len(tokens)):
        ids, offsets = predictor.tokenise(
            pa.array([" ".join(tokens[max(position - 2, 0) : position + 3])])
        )
        log_probs = (
            network.log_probabilities(network.windows(ids, offsets), ids)
            - predictor.sharing[ids]
        )
        total += log_probs[min(position, 2)]
    assert score_texts(["before", " ".join(tokens), "after"], model)[1][
        "log_likelihood"
    ] == pytest.approx(total, rel=1e-5)


@pytest.mark.parametrize("n_listed", [0, 60, 10_000])
def test_out_of_vocabulary_words_are_scored_by_frequency_via_lookup_or_join(n_listed):
    lexicon = sorted(set(words(400, 2)))
    corpus = ["the", "of"] * 1500 + random.Random(1).choices(
        lexicon, 1 / np.arange(1, len(lexicon) + 1), k=3000
    )
    docs_df = make_docs_df(" ".join(corpus[start::29]) for start in range(29))
    model = fit_masked_model(docs_df, n_words=2, n_averages=1, n_listed=n_listed)
    assert len(model.listed) <= n_listed

    tokens = ["the", *lexicon, "of", *lexicon[::3], "neverseen"]
    network = model.predictor.network
    ids, offsets = model.predictor.tokenise(pa.array([" ".join(tokens)]))
    word_counts = Counter(corpus)
    last_byte_counts = Counter(word.encode()[-1] for word in corpus[3000:])
    oov_probs = [
        max(word_counts[word], 1) / (last_byte_counts[word.encode()[-1]] + 1)
        for word in tokens
        if word not in ("the", "of")
    ]
    expected = (
        network.log_probabilities(network.windows(ids, offsets), ids).sum()
        + np.log(oov_probs).sum()
    )
    assert score_texts([" ".join(tokens)], model)[0]["log_likelihood"] == pytest.approx(
        expected, rel=1e-6
    )


def test_duplicate_rows_and_null_ids_are_each_scored_once():
    text = " ".join(generate_markov_text(50, 1))
    docs_df = make_df(
        "doc_id long, text string",
        [(1, text), (1, text), (2, text), (None, text), (None, text)],
    )
    scores = score_documents(
        docs_df, fit_masked_model(docs_df, n_words=2, n_averages=1, n_listed=0)
    ).toArrow()
    assert Counter(scores["doc_id"].to_pylist()) == {1: 2, 2: 1, None: 2}
    assert scores["log_likelihood"].to_pylist() == pytest.approx(
        [scores["log_likelihood"][0].as_py()] * 5
    )


def test_scores_edge_case_and_very_long_texts(model):
    scores = score_texts(
        [*EDGE_CASE_TEXTS, " ".join(generate_markov_text(300_000, 7))], model
    )
    assert (
        scores[:4] == [{"n_tokens": 0, "log_likelihood": 0.0, "perplexity": None}] * 4
    )
    assert all(
        score["log_likelihood"] < 0 and score["perplexity"] < np.inf
        for score in scores[4:]
    )
    assert scores[-1]["n_tokens"] == 300_000


def test_empty_corpus_yields_uniform_model():
    model = fit_masked_model(make_df("text string, word int", []))
    assert score_texts(["any words at all"], model)[0]["perplexity"] == pytest.approx(
        256, rel=0.2
    )
    assert score_texts([], model) == []


def test_model_trained_on_clean_text_gives_held_out_junk_low_likelihood(
    spark, sample_dir
):
    docs_df = queries.read_corpus(spark, sample_dir).withColumn(
        "is_junk", col("text").rlike("%%%|&&&|###")
    )
    model = fit_masked_model(docs_df.filter("doc_id % 5 > 0 and not is_junk"))
    scored_df = score_documents(
        docs_df.filter("doc_id % 5 = 0 or is_junk"), model
    ).join(docs_df, "doc_id")
    per_char_scores = collect_sorted(
        scored_df, "is_junk", col("log_likelihood") / length("text")
    )
    junk_scores, clean_scores = (
        [score for is_junk, score in per_char_scores if is_junk == label]
        for label in (True, False)
    )
    assert np.median(junk_scores) < np.percentile(clean_scores, 10)


def test_scores_every_sample_document(spark, sample_dir):
    actual = collect_sorted(
        queries.document_fluency(spark, sample_dir).filter("perplexity > 1"), "doc_id"
    )
    assert actual == [(row["doc_id"],) for row in load_sample_rows(sample_dir)]

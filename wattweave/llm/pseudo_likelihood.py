"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", ACL 2020).

A ``WindowNetwork`` is trained on the corpus and then predicts each token from its left and right context. A
document's score is the sum of these conditional log-probabilities. Tokens are lowercased words and runs of ASCII
punctuation. All documents are used for both the vocabulary and training. Each partition trains a local copy of the
network, and the copies are averaged by tree aggregation several times per epoch (McDonald, Hall and Mann, NAACL 2010).

The vocabulary contains every word in the corpus. The network predicts frequent words directly. For any other word it
predicts a suffix bucket (the word's last byte), whose probability is split among its words in proportion to their
counts. The highest of these counts are shipped with the tasks. The long tail, which grows with the corpus, stays in
a DataFrame and is joined.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from wattweave.llm.arrays import to_list_array, segment_sums
from wattweave.llm.groups import materialize
from wattweave.llm.texts import (
    NON_WHITESPACE_MASK,
    chunks,
    make_text_udf,
    whole_text,
    compute_word_hashes,
)
from wattweave.llm.window_network import WindowNetwork
from wattweave.operators.joins import lookup_join
from wattweave.sources.workspace import ship_library

# Maximum number of word counts (16 bytes each) to ship with the tasks.
MAX_LISTED_WORDS = 2**17

_CHAR_CLASS_TABLE = NON_WHITESPACE_MASK * np.uint8(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)]
)
_N_SUFFIX_BUCKETS = 256
_SHUFFLED_BYTES = 2**20
_BATCH_TOKENS = 2048
_SCORED_AT_ONCE = 2**13
_LEARNING_RATE = 0.3
# Joined log counts are summed as fixed-point integers, so the result does not depend on row order.
_UNITS_PER_NAT = 2**28


@dataclass(frozen=True)
class TokenPredictor:
    """A network and its vocabulary entries: the hashes of the frequent ``words``, then one entry per suffix bucket.

    ``ids`` maps each entry to its token id. ``sharing``, indexed by token id, is the log of a bucket's total count:
    all of its occurrences in the corpus, plus one for unseen words. It is 0 for frequent words.
    """

    words: np.ndarray
    ids: np.ndarray
    sharing: np.ndarray
    network: WindowNetwork

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each word hash, falling back to its suffix bucket."""
        indices = pc.index_in(hashes, pa.array(self.words)).fill_null(-1).to_numpy()
        return np.where(
            indices < 0,
            len(self.words) + hashes.astype(np.uint8).astype(np.int32),
            indices,
        )

    def tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        hashes, offsets = compute_word_hashes(texts, _CHAR_CLASS_TABLE)
        return self.ids[self.entries(hashes)], offsets

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log-probability given its context, scoring a suffix bucket as a word with count 1."""
        windows = self.network.windows(ids, offsets)
        log_probs = -self.sharing[ids]
        for start in range(0, len(ids), _SCORED_AT_ONCE):
            batch = slice(start, start + _SCORED_AT_ONCE)
            log_probs[batch] += self.network.log_probabilities(
                windows[:, batch], ids[batch]
            )
        return log_probs


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A ``predictor`` and the count ``n`` of each ``word`` that occurs more than once.

    The counts are split into ``listed``, an in-memory table sorted by hash, and ``unlisted``, the distributed long tail.
    """

    predictor: TokenPredictor
    listed: pa.Table
    unlisted: DataFrame


def fit_masked_model(
    docs: DataFrame,
    n_words: int = 4096,
    radius: int = 2,
    width: int = 23,
    mask_rate: float = 0.15,
    n_averages: int = 3,
    epochs: int = 1,
    n_listed: int = MAX_LISTED_WORDS,
) -> MaskedLanguageModel:
    """Train a masked language model on the entire ``text`` column, without deduplicating rows.

    Each epoch splits the documents into ``n_averages`` shards and masks a fraction ``mask_rate`` of the tokens in each.
    The network size depends on ``n_words``, the context ``radius`` and the hidden ``width``. Ties in word frequency are
    broken by hash. ``n_listed`` limits the word counts shipped with the tasks and does not affect any probability.
    If the corpus has no tokens, the suffix buckets are roughly equally likely. Task retries are deterministic, but a
    different partitioning gives a slightly different network.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(whole_text("text").alias("text"))
    counts = materialize(
        texts.mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    predictor = _init_predictor(counts, n_words, radius, width)
    for step in range(epochs * n_averages):
        shard = texts.filter(
            pmod(xxhash64("text"), lit(n_averages)) == step % n_averages
        )
        local_models = shard.mapInArrow(
            partial(
                _train_partition, predictor=predictor, mask_rate=mask_rate, step=step
            ),
            "sums binary",
        )
        sums = local_models.rdd.map(lambda row: np.frombuffer(row.sums)).treeAggregate(
            np.zeros(1), np.add, np.add, depth=3
        )
        if sums[0]:
            weights = (
                (sums[1:] / sums[0])
                .astype(np.float32)
                .reshape(predictor.network.weights.shape)
            )
            predictor = replace(
                predictor, network=replace(predictor.network, weights=weights)
            )
    repeated = counts.filter(col("n") > 1)
    is_listed = col("n") > _estimate_count_cutoff(repeated, n_listed)
    return MaskedLanguageModel(
        predictor,
        repeated.filter(is_listed).toArrow().sort_by("word"),
        repeated.filter(~is_listed),
    )


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_tokens``, ``log_likelihood`` and ``perplexity`` of its full text.

    Null, empty and blank texts have no tokens, a log-likelihood of 0 and a null perplexity. Unseen words are scored as
    if seen once. Rows are scored independently, including duplicates and rows with a null id. Other columns are ignored.
    """
    row_id = monotonically_increasing_id().alias("row")
    scored = materialize(
        docs.select("doc_id", _score_text("text", model).alias("found")).select(
            row_id, "doc_id", "found.*"
        )
    )
    log_counts = model.unlisted.select(
        "word", F.round(log("n") * _UNITS_PER_NAT).cast("long").alias("gain")
    )
    unlisted_words = scored.select("row", explode("unlisted").alias("word"))
    matched = lookup_join(
        unlisted_words,
        log_counts,
        "word",
        spread_by="row",
        how="inner",
        broadcast_bytes=0,
    )
    corrections = matched.groupBy("row").agg(
        (F.sum("gain") / _UNITS_PER_NAT).alias("gain")
    )
    log_likelihood = col("total") + zeroifnull("gain")
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
    )


def _score_text(text_col: str, model: MaskedLanguageModel) -> Column:
    """Return a text's ``n_tokens``, ``total`` log-probability and ``unlisted`` words, scoring the latter with count 1."""
    predictor = model.predictor
    listed_words = model.listed["word"].to_numpy()
    log_counts = np.log(model.listed["n"].to_numpy())

    def score_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_word_hashes(texts, _CHAR_CLASS_TABLE)
        vocab_idx = predictor.entries(hashes)
        log_probs = predictor.log_probabilities(predictor.ids[vocab_idx], offsets)
        rare_idx = np.flatnonzero(vocab_idx >= len(predictor.words))
        rare_words = hashes[rare_idx].view(np.int64)
        listed_idx = np.searchsorted(listed_words, rare_words)
        is_listed = listed_idx < len(listed_words)
        is_listed[is_listed] = (
            listed_words[listed_idx[is_listed]] == rare_words[is_listed]
        )
        log_probs[rare_idx[is_listed]] += log_counts[listed_idx[is_listed]]
        unlisted = to_list_array(
            rare_words[~is_listed], np.searchsorted(rare_idx[~is_listed], offsets)
        )
        columns = {
            "n_tokens": np.diff(offsets),
            "total": segment_sums(log_probs, offsets),
            "unlisted": unlisted,
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return make_text_udf(
        score_batch, "n_tokens long, total double, unlisted array<long>"
    )(text_col)


def _estimate_count_cutoff(counts: DataFrame, n_listed: int) -> int:
    """Return a count exceeded by at most ``n_listed`` words, using a log-scale histogram with eight bins per doubling."""
    bins = counts.groupBy(floor(log2("n") * 8)).agg(
        F.max("n").alias("highest"), count("*").alias("n_words")
    )
    for max_count, n_words in sorted(
        bins.select("highest", "n_words").collect(), reverse=True
    ):
        n_listed -= n_words
        if n_listed < 0:
            return max_count
    return 0


def _init_predictor(
    counts: DataFrame, n_words: int, radius: int, width: int
) -> TokenPredictor:
    words, word_counts = map(
        np.array, counts.orderBy(desc("n"), "word").limit(n_words).toArrow().columns
    )
    buckets, bucket_counts = map(
        np.array,
        counts.groupBy(pmod("word", lit(_N_SUFFIX_BUCKETS))).sum("n").toArrow().columns,
    )
    rare_counts = np.bincount(buckets, bucket_counts, _N_SUFFIX_BUCKETS) - np.bincount(
        words % _N_SUFFIX_BUCKETS, word_counts, _N_SUFFIX_BUCKETS
    )
    frequency = np.concatenate([word_counts, rare_counts + 1])
    order = np.argsort(-frequency, kind="stable")
    log_normalizers = np.pad(np.log1p(rare_counts), (len(words), 0))[order]
    network = WindowNetwork.from_counts(frequency[order], radius, width)
    return TokenPredictor(
        words.view(np.uint64),
        np.argsort(order).astype(np.int32),
        log_normalizers,
        network,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            compute_word_hashes(chunk, _CHAR_CLASS_TABLE)[0].view(np.int64)
            for chunk in chunks(batch["text"])
        ]
        yield pa.record_batch(
            pa.chunked_array(hashes, pa.int64()).value_counts().flatten(), ["word", "n"]
        )


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    predictor: TokenPredictor,
    mask_rate: float,
    step: int,
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and yield one row: the masked token count, followed by the weights scaled by that count."""
    network = replace(predictor.network, weights=predictor.network.weights.copy())
    squared_grads = np.ones_like(network.weights)
    rng = np.random.default_rng(step)
    n_masked = 0
    for batch in batches:
        for texts in chunks(batch["text"], _SHUFFLED_BYTES):
            ids, offsets = predictor.tokenise(texts)
            windows = network.windows(ids, offsets)
            masked_idx = rng.permutation(
                np.flatnonzero(rng.random(len(ids)) < mask_rate)
            )
            for start in range(0, len(masked_idx), _BATCH_TOKENS):
                minibatch = masked_idx[start : start + _BATCH_TOKENS]
                network.learn(
                    windows[:, minibatch],
                    ids[minibatch],
                    squared_grads,
                    _LEARNING_RATE / (1 + step) ** 0.5,
                )
            n_masked += len(masked_idx)
    if n_masked:
        yield pa.record_batch(
            {"sums": [(n_masked * np.append(np.ones(1), network.weights)).tobytes()]}
        )

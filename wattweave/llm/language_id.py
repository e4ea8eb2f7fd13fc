"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a logistic classifier over hashed byte n-grams separates
the languages with that bit set from the rest, so the correct codeword is still nearest when a few bits are wrong
(Dietterich and Bakiri, JAIR 1995). Decoding weights each bit's loss by its classifier's reliability on the
candidate language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding", VISAPP 2008).

Training uses a bounded sample. Prediction reads every text in full and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    isnotnull,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    xxhash64,
)

from wattweave.llm.arrays import segment_sums
from wattweave.llm.texts import (
    MAX_CHUNK_BYTES,
    flatten_padded_lowercase,
    make_text_udf,
    whole_text,
)
from wattweave.operators.columns import with_columns_once

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 16
_PASSAGE_CHARS = 160
_EPOCHS = 2
_BATCH_PASSAGES = 256
_MIN_STEPS = 40
_LEARNING_RATE = 0.5
_SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces, since they carry little language signal.
_LETTER_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``codewords`` (+1/-1) and ``reliability`` have shape (languages, bits); ``weights`` is (features, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language probabilities. The nearest codeword gets the highest probability."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        loss = (
            np.logaddexp(0, -logits) @ pos_weights.T
            + np.logaddexp(0, logits) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so twice the gap in mean loss is one classifier's log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame, rows_per_language: int = 1000, max_passages: int = 16_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with no label or no letters.

    The sample is bounded in two ways. About ``rows_per_language`` texts per language are sampled by hash
    and split into 160-character passages, and at most ``max_passages`` distinct passages are collected.
    Duplicate rows therefore count once, and the result is independent of row order and partitioning. If there
    are no usable rows, the model only predicts ``und``.
    """
    sample = _sample_passages(labelled_df, rows_per_language, max_passages)
    languages = tuple(sorted(set(sample["lang"].to_pylist()))) or (UNDETERMINED,)
    codebook = codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(
            languages,
            codebook,
            np.zeros((2**_FEATURE_BITS, 1), np.float32),
            np.ones((1, 1)),
        )
    passages = sample["passage"].combine_chunks()
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    weights = _fit_bit_classifiers(
        passages,
        codebook[labels],
        len(labels) / len(languages) / np.bincount(labels)[labels],
    )
    is_correct = _compute_logits(weights, passages) * codebook[labels] > 0
    accuracy = (
        np.stack(
            [
                is_correct[labels == label].mean(axis=0)
                for label in range(len(languages))
            ]
        )
        + 1e-6
    )
    return LanguageModel(
        languages, codebook, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def identify_language(
    text: Column | str, model: LanguageModel, min_margin: float = 0.2
) -> Column:
    """Return a struct of the predicted ``lang``, its probability ``score``, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_margin``. Ties go to the
    language that sorts first. Null texts and texts without letters get ``und``, score 0 and are ambiguous.
    """

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.decode(_compute_logits(model.weights, texts))
        runner_up, best = np.sort(np.pad(probabilities, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        lang = np.where(
            has_letter,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        columns = [
            lang,
            np.where(lang == UNDETERMINED, 0.0, best),
            ~has_letter | (best - runner_up < min_margin),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous"])

    return make_text_udf(predict, "lang string, score double, ambiguous boolean")(text)


def filter_unambiguous_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.2
) -> DataFrame:
    """Drop rows whose ``text`` is ambiguous to ``identify_language``. Other rows, including duplicates, are unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    predictions_df = with_columns_once(
        nested_df, {"found": identify_language("row.text", model, min_margin)}
    )
    return predictions_df.filter(~col("found.ambiguous")).select("row.*")


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in at least half their bits.

    Up to five languages use an exhaustive code, with one bit per binary split. Larger sets use rows of a Hadamard matrix.
    """
    language = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        bits = np.arange(1, max(2 ** (n_languages - 1), 2)) >> language
    else:
        bits = np.bitwise_count(
            np.arange(1, max(2 ** n_languages.bit_length(), 16)) & (language + 1)
        )
    return np.where(bits & 1, 1, -1)


def _sample_passages(
    labelled_df: DataFrame, rows_per_language: int, max_passages: int
) -> pa.Table:
    valid_df = labelled_df.filter(isnotnull("lang")).select(
        "lang", whole_text("text").alias("text")
    )
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    n_texts = create_map(*[lit(value) for row in lang_counts for value in row]).cast(
        "map<string, long>"
    )
    sampled_df = valid_df.filter(pmod("draw", n_texts[col("lang")]) < rows_per_language)
    exploded_passages = posexplode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    passages = sampled_df.select(
        "lang", exploded_passages.alias("number", "passage")
    ).groupBy("lang", "passage")
    # Later passages in a text are less likely to be sampled, so that one very long text cannot dominate the sample.
    passages = passages.agg(F.min("number").alias("number")).withColumn(
        "draw", xxhash64("passage", "lang")
    )
    sort_key = pmod("draw", lit(2**20)) * (col("number") + 1)
    return (
        passages.orderBy(sort_key, "draw").limit(max_passages).toArrow().sort_by("draw")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces, returning flat bytes and offsets."""
    data, offsets = flatten_padded_lowercase(texts)
    data = _LETTER_TABLE[data]
    is_extra_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _hash_ngrams(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> list[np.ndarray]:
    """For each order, hash the n-gram ending at each position in [start, stop), truncated at the start of its text."""
    text_starts = (
        offsets[np.searchsorted(offsets, start - 3) : np.searchsorted(offsets, stop)]
        - start
    )
    packed_bytes = np.zeros(stop - start, np.uint32)
    for lag in range(4):
        lagged = np.pad(data[max(start - lag, 0) : stop], (max(lag - start, 0), 0))[
            : stop - start
        ]
        boundary_idx = (text_starts[:, None] + np.arange(lag)).ravel()
        lagged[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(lagged))]] = 0
        packed_bytes |= lagged.astype(np.uint32) << 8 * lag
    # Fibonacci hashing: multiply by 2^32 divided by the golden ratio and keep the top bits.
    return [
        (packed_bytes & 256**order - 1) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        for order in _NGRAM_ORDERS
    ]


def _length_scale_factors(offsets: np.ndarray) -> np.ndarray:
    """Return the scale factor for each text's n-gram counts. Confidence grows with length only up to one passage."""
    length = np.diff(offsets)[:, None]
    return np.sqrt(np.minimum(length, _PASSAGE_CHARS)) / length


def _compute_logits(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the log-odds that each bit is set, with shape (texts, bits)."""
    data, offsets = _normalize_texts(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    stride = max(MAX_CHUNK_BYTES // weights.shape[1], 1024)
    for start in range(0, len(data), stride):
        stop = min(start + stride, len(data))
        scores = sum(
            weights.take(feature, axis=0)
            for feature in _hash_ngrams(data, offsets, start, stop)
        )
        sums += segment_sums(scores, offsets.clip(start, stop) - start)
    return sums * _length_scale_factors(offsets)


def _fit_bit_classifiers(
    passages: pa.Array, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using AdaGrad. Passages must already be in random order."""
    weights = np.zeros((2**_FEATURE_BITS, targets.shape[1]), np.float32)
    grad_sq_sum = np.full(weights.shape, 0.01, np.float32)
    n_batches = -(-len(passages) // _BATCH_PASSAGES)
    for step in range(max(_EPOCHS * n_batches, _MIN_STEPS)):
        batch = slice(
            start := step % n_batches * _BATCH_PASSAGES, start + _BATCH_PASSAGES
        )
        data, offsets = _normalize_texts(passages[batch])
        error = (
            targets[batch] - np.tanh(_compute_logits(weights, passages[batch]) / 2)
        ) / 2
        position_grads = np.repeat(
            (error * sample_weights[batch, None] * _length_scale_factors(offsets)).T,
            np.diff(offsets),
            axis=1,
        )
        features = np.concatenate(_hash_ngrams(data, offsets, 0, len(data))).astype(
            np.intp
        )
        gradient = np.stack(
            [
                np.bincount(features, np.tile(grad, len(_NGRAM_ORDERS)), len(weights))
                for grad in position_grads
            ],
            axis=1,
        )
        grad_sq_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    # Quantize to multiples of 1/16 so that sums are exact and a text's logits do not depend on the rest of its chunk.
    return np.rint(weights * 16) / 16

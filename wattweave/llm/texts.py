"""Helpers for passing text to NumPy in bounded-size chunks and tokenizing it into words and shingles."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wattweave.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_segments,
    lengths_to_offsets,
    mix64,
    segment_sums,
    run_start_mask,
)
from wattweave.sources.workspace import ship_library

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
MAX_CHUNK_BYTES = 2**18
SHINGLE_WORDS = 5

# Lookup table by byte value: 0 for ASCII whitespace, 1 otherwise.
NON_WHITESPACE_MASK = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], np.uint8
)


def whole_text(text: Column | str) -> Column:
    """Sanitize text for Arrow, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function that returns one value per sanitized text as an Arrow UDF over a text column."""
    ship_library(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, chunks(batch, chunk_bytes))

    return lambda text: arrow_udf(apply_in_chunks, return_type)(whole_text(text))


def chunks(texts: pa.Array, chunk_bytes: int = MAX_CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split texts into consecutive slices. A slice may exceed ``chunk_bytes``, but by less than the size of its last text."""
    _, offsets = flatten_to_bytes(texts)
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_bytes))
    return (texts[start:end] for start, end in pairwise([*chunk_starts, len(texts)]))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of a string or binary array, and the offsets of its values."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split flattened texts before each byte set in ``split_mask``. Return the dictionary-encoded parts and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return parts.dictionary_encode(), np.searchsorted(boundaries, offsets)


def flatten_padded_lowercase(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad it with a space on both sides, and apply ``flatten_to_bytes``."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return flatten_to_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )


def compute_word_hashes(
    texts: pa.Array, byte_class_table: np.ndarray = NON_WHITESPACE_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word, and per-text offsets into the hashes.

    A word is a maximal run of bytes of the same nonzero class. The lowest byte of a hash is the word's last byte.
    """
    data, offsets = flatten_padded_lowercase(texts)
    byte_classes = byte_class_table.take(data)
    run_starts = np.flatnonzero(run_start_mask(byte_classes))
    word_runs = np.flatnonzero(byte_classes[run_starts])
    starts = run_starts[word_runs]
    ends = run_starts[word_runs + 1]

    n_limbs = (ends - starts + 7) >> 3
    word_idx, limb_idx = expand_segments(n_limbs)
    limb_starts = starts[word_idx] + 8 * limb_idx
    padding_bits = (8 * np.maximum(limb_starts + 8 - ends[word_idx], 0)).astype(
        np.uint64
    )
    limb_hashes = mix64(
        (sliding_uint64(data)[limb_starts] << padding_bits)
        + (limb_idx.astype(np.uint64) * 64 + padding_bits) * GOLDEN_RATIO_64
    )
    hashes = segment_sums(limb_hashes, lengths_to_offsets(n_limbs))
    return hashes << 8 | data[ends - 1], np.searchsorted(starts, offsets)


def compute_shingle_hashes(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted hashes of each text's ``width``-word shingles, including duplicates.

    Words are split on ASCII whitespace and lowercased. A shorter or empty text produces a single shingle.
    """
    word_hashes, offsets = compute_word_hashes(texts)
    n_words = np.diff(offsets)
    # Zero-pad after each text so that shingles do not cross into the next one.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        shingles *= GOLDEN_RATIO_64
        shingles += padded[shift : shift + len(shingles)]
    shingles = mix64(shingles)
    starts = lengths_to_offsets(n_words + width)[:-1]
    ends = starts + np.maximum(n_words - width + 1, 1)
    return [
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]

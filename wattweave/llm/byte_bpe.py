"""Byte-level BPE with a hierarchical-bitmap priority queue.

The symbols of all distinct pre-tokens in a chunk of texts are stored as linked lists. Each adjacent pair is
queued in a bucket by merge rank, and find-first-set over a tree of 64-bit words locates the lowest non-empty
bucket. Each bucket is merged as a batch, skipping entries invalidated by earlier merges. Pre-tokens are never
rescanned, so a million-byte pre-token costs no more per byte than an ordinary word.

The public functions are row-wise column expressions and require no shuffle. Every row, including duplicates,
gets its own result, and no other column is read or modified.
"""

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wattweave.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from wattweave.llm.texts import (
    split_and_dictionary_encode,
    flatten_to_bytes,
    make_text_udf,
)
from wattweave.llm.vocabularies import read_vocabulary, make_regex_splitter
from wattweave.sources.workspace import ship_library

# Pre-tokenizer for the rank files: English contractions, then letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks contain a higher share of duplicate words, which only need to be merged once.
_CHUNK_BYTES = 6 * 2**20
_NO_RANK = np.iinfo(np.int32).max


def encode(text: Column | str, ranks_path: str) -> Column:
    """Encode the full text as token ids using a ``.tiktoken`` rank file, without special tokens.

    Null and empty texts produce no tokens. Pairs of equal rank are merged from left to right.
    """
    ranks = read_vocabulary(ranks_path)
    return make_text_udf(
        lambda texts: _load_codec(ranks).encode(texts), "array<int>", _CHUNK_BYTES
    )(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """Decode token ids to bytes. A null list decodes to empty bytes, and a null or unknown id to U+FFFD."""
    ranks = read_vocabulary(ranks_path)
    ship_library(SparkSession.active())

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_load_codec(ranks).decode, batches)

    return arrow_udf(decode_batches, "binary")(ids)


def encode_and_decode(text: Column | str, ranks_path: str) -> Column:
    """Return a struct of the token ``ids`` from ``encode`` and their ``decoded`` bytes, using a single Python UDF."""
    ranks = read_vocabulary(ranks_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _load_codec(ranks).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _load_codec(ranks).decode(ids)], ["ids", "decoded"]
        )

    return make_text_udf(round_trip, "ids array<int>, decoded binary", _CHUNK_BYTES)(
        text
    )


class RankQueue:
    """Bucket queue of positions keyed by rank. Leaf bits mark non-empty buckets; parent bits mark non-zero words."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        """Add positions to the bucket for ``rank``."""
        if rank not in self._buckets:
            self._buckets[rank], index = [], rank
            for words in self._levels:
                index, bit = divmod(index, 64)
                words[index] |= 1 << bit
        self._buckets[rank].append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = rank * 64 + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BpeCodec:
    """BPE encoder and decoder in which a token's id is also the rank of every merge that produces it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.n_ids = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self.n_ids + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, rank = np.array([*merges, (self.n_ids, self.n_ids, _NO_RANK)]).T
        self._pairs = left << 32 | right
        self._pair_ranks = rank.astype(np.int32)
        # Tokens that are inputs to a merge with a lower rank than their own.
        self.outranked = {*left[rank < left].tolist(), *right[rank < right].tolist()}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids, or ``_NO_RANK`` if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, splitting each distinct word and merging each distinct pre-token only once."""
        data, offsets = flatten_to_bytes(texts)
        # A space next to a visible ASCII character always starts a pre-token, regardless of context.
        is_visible = np.pad((data > 32) & (data < 127), 1)
        words, text_offsets = split_and_dictionary_encode(
            data, offsets, (data == 32) & (is_visible[:-2] | is_visible[2:])
        )
        pre_tokens, word_offsets = _split(words.dictionary)
        word_ids = _concat_lists(
            self._merge(pre_tokens.dictionary).take(pre_tokens.indices), word_offsets
        )
        return _concat_lists(word_ids.take(words.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.n_ids), flat_ids, self.n_ids
        )
        tokens = self._tokens.fill_null("\ufffd".encode()).take(lookup_ids)
        return pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token. Pre-tokens already in the vocabulary map directly to their id."""
        data, offsets = flatten_to_bytes(pre_tokens)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        symbols[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        keep_mask = np.repeat(vocab_ids < 0, lengths)
        keep_mask[offsets[:-1]] = True
        ids = _TokenMerger(
            self,
            np.insert(
                symbols[keep_mask],
                lengths_to_offsets(np.where(vocab_ids < 0, lengths, 1)),
                self.n_ids,
            ),
        ).run()
        separators = np.flatnonzero(ids == self.n_ids)
        return to_list_array(
            ids[ids != self.n_ids], separators - np.arange(len(separators))
        )


class _TokenMerger:
    """Applies merges to a doubly linked list of ids, with pre-tokens delimited by a sentinel id that never merges."""

    def __init__(self, codec: BpeCodec, ids: np.ndarray):
        self.codec = codec
        self.ids = ids
        self.queue = RankQueue(codec.n_ids)
        positions = np.arange(len(ids), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.rank_at = np.full(len(ids), _NO_RANK, np.int32)
        self._enqueue(positions[:-1])

    def run(self) -> np.ndarray:
        """Merge until no mergeable pair is left and return the remaining ids."""
        while self.queue:
            rank, positions = self.queue.pop()
            positions = np.sort(positions[self.rank_at[positions] == rank])
            if len(positions):
                self._merge(
                    rank,
                    self._mergeable_together(
                        rank, positions[run_start_mask(positions)]
                    ),
                )
        return self.ids[self.ids >= 0]

    def _enqueue(self, positions: np.ndarray) -> None:
        self.rank_at[positions] = ranks = self.codec.pair_ranks(
            self.ids[positions], self.ids[self.after[positions]]
        )
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NO_RANK])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(ranks)).tolist(), len(positions)]
        ):
            self.queue.push(int(ranks[start]), positions[start:end])

    def _mergeable_together(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """From a bucket's sorted positions, select those that sequential left-to-right BPE would merge next."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        selected = positions
        if overlaps.any():
            indices = np.arange(len(positions))
            selected = positions[
                (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps)))
                % 2
                == 0
            ]
        if rank in self.codec.outranked:
            # A merge can create a lower-ranked pair, which takes priority over the rest of this bucket.
            merged = np.full(len(selected), rank)
            left = self.ids[self.before[selected]]
            successors = self.after[self.after[selected]]
            left[1:][successors[:-1] == selected[1:]] = rank
            new_ranks = np.minimum(
                self.codec.pair_ranks(left, merged),
                self.codec.pair_ranks(merged, self.ids[successors]),
            )
            if (new_ranks < rank).any():
                selected = selected[: np.argmax(new_ranks < rank) + 1]
                self.queue.push(rank, positions[positions > selected[-1]])
        return selected

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        removed = self.after[positions]
        self.ids[positions], self.ids[removed], self.rank_at[removed] = (
            rank,
            -1,
            _NO_RANK,
        )
        self.after[positions] = successors = self.after[removed]
        self.before[successors] = positions
        self._enqueue(np.concatenate([self.before[positions], positions]))


@lru_cache(maxsize=2)
def _load_codec(rank_file_contents: str) -> BpeCodec:
    lines = map(str.split, filter(str.strip, rank_file_contents.splitlines()))
    return BpeCodec({base64.b64decode(token): int(rank) for token, rank in lines})


def _split(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split words into pre-tokens and return the dictionary-encoded pre-tokens with per-word offsets."""
    find_all = make_regex_splitter(SPLIT_PATTERN)
    matches = [
        (word,) if word.removeprefix(" ").isalpha() else find_all(word)
        for word in words.to_numpy(False)
    ]
    pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.binary())
    return pre_tokens.dictionary_encode(), lengths_to_offsets(
        np.fromiter(map(len, matches), np.int64)
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])

"""Count the tokens in every prefix of a text using dynamic programming, for BPE with an end-of-word suffix.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. It is therefore enough to know
the last token of each prefix: its count is one more than the count of the prefix before that token. The last token
is found by extending the final byte to the left, using the last tokens already computed. The BPE merge loop is never
run. Token budget queries use the stored counts, which, unlike token offsets, handle truncation in mid-word.

The functions are column expressions and cause no shuffle. Each row, including duplicates, gets its own result,
and no other column is read or modified.
"""

import json
from array import array
from functools import lru_cache
from itertools import accumulate, chain, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    nullifzero,
    reverse,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from wattweave.llm.arrays import to_list_array, segment_sums
from wattweave.llm.texts import (
    NON_WHITESPACE_MASK,
    split_and_dictionary_encode,
    flatten_to_bytes,
    make_text_udf,
)
from wattweave.llm.vocabularies import read_vocabulary, make_regex_splitter

# Words in larger chunks share more prefixes, so more work is reused.
_CHUNK_BYTES = 8 * 2**20
_MAX_CACHE_ENTRIES = 500_000
# Token ids are assigned in creation order: bytes, then end-of-word bytes, then merges.
_WORD_END = 256
_FIRST_MERGE = 512
_TOKEN_BITS = 24
# The only pre-tokens with a prefix that is not itself a single pre-token.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def prefix_token_counts(text: Column | str, tokenizer_path: str) -> Column:
    """Return an array with one entry per code point: the token count of the prefix ending at that code point.

    No tokens are added and nothing is truncated. A special token in the text counts as one token. Null and empty
    texts give an empty array. Positions inside a combining sequence that normalization rewrites get the count for
    the whole sequence.
    """
    description = read_vocabulary(tokenizer_path)
    return make_text_udf(
        lambda texts: _load_prefix_counter(description).counts(texts),
        "array<int>",
        _CHUNK_BYTES,
    )(text)


def total_tokens(counts: Column | str) -> Column:
    """Return the token count of the full text, given its ``prefix_token_counts``."""
    return zeroifnull(try_element_at(counts, lit(-1))).cast("long")


def max_chars_within_budget(counts: Column | str, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic, as completing a word can lower them, so the result may lie past the first prefix that
    exceeds the budget.
    """
    position_from_end = array_position(
        transform(reverse(counts), lambda count: count <= budget), True
    )
    prefix_length = zeroifnull(size(counts) + 1 - nullifzero(position_from_end))
    return when(total_tokens(counts) <= budget, size(counts)).otherwise(prefix_length)


class _TokenMergeCache(dict):
    """Maps a bit-packed (last token of a prefix, next token) pair to the token that the latter merges into, or 0."""

    def __init__(self, merges: list[tuple[int, int]]):
        self._made_by = {pair: token for token, pair in enumerate(merges, _FIRST_MERGE)}
        self._right_part = [None] * _FIRST_MERGE + [right for _, right in merges]

    def __missing__(self, packed_pair: int) -> int:
        """Find and cache the earliest applicable merge.

        Before the left token was formed, its right child was the adjacent token, so each right descendant is checked too.
        """
        left, right = divmod(packed_pair, 1 << _TOKEN_BITS)
        earliest_merge = 0
        rank_limit = len(self._right_part)
        while left is not None:
            if (merged := self._made_by.get((left, right), rank_limit)) < rank_limit:
                earliest_merge = merged
            left, rank_limit = self._right_part[left], left
        if len(self) == _MAX_CACHE_ENTRIES:
            self.clear()
        self[packed_pair] = earliest_merge
        return earliest_merge


class PrefixTable:
    """Dynamic programming table for one pre-token. Entries for the prefix shared with the previous one are reused."""

    def __init__(self, merges: list[tuple[str, str]], end_of_word_suffix: str):
        alphabet = _bytes_to_unicode()
        token_ids = {
            token: token_id
            for token_id, token in enumerate(
                [*alphabet, *(char + end_of_word_suffix for char in alphabet)]
            )
        }
        pairs, self._n_bytes = [], [1] * _FIRST_MERGE
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            pairs.append((token_ids[left], token_ids[right]))
            token_ids[left + right] = len(self._n_bytes)
            self._n_bytes.append(
                self._n_bytes[token_ids[left]] + self._n_bytes[token_ids[right]]
            )
        self._joins = _TokenMergeCache(pairs)
        # Per byte: the bit-shifted last token (_last) and the token count if the word continues (_open).
        # Per character: the token count if the word ends there (_closed).
        self._word, self._last, self._open = "", [0], [0]
        self._closed, self._steps = [0], array("i")

    def steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a pre-token, packed as 32-bit integers."""
        prefix_len = 0
        for prev_char, char in zip(self._word, word, strict=False):
            if prev_char != char:
                break
            prefix_len += 1
        last_tokens = self._last
        counts = self._open
        end_counts = self._closed
        merge_cache = self._joins
        n_bytes = self._n_bytes
        self._word, end = word, len(word[:prefix_len].encode())
        del (
            last_tokens[end + 1 :],
            counts[end + 1 :],
            end_counts[prefix_len + 1 :],
            self._steps[prefix_len:],
        )
        for character in word[prefix_len:]:
            for byte in character.encode():
                token, start, end = byte, end, end + 1
                while start and (merged := merge_cache[last_tokens[start] | token]):
                    token, start = merged, end - n_bytes[merged]
                last_tokens.append(token << _TOKEN_BITS)
                counts.append(counts[start] + 1)
            token, start = _WORD_END + byte, end - 1
            while start and (token := merge_cache[last_tokens[start] | token]):
                start = end - n_bytes[token]
            self._steps.append(counts[start] + 1 - end_counts[-1])
            end_counts.append(counts[start] + 1)
        return self._steps.tobytes()


class PrefixCounter:
    """Computes prefix token counts for full texts, given a ``tokenizers`` config that splits by regex and drops whitespace."""

    def __init__(self, description: str):
        config = json.loads(description)
        if not config["model"].get("end_of_word_suffix"):
            raise ValueError("the tokenizer is not BPE with word ends")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._table = PrefixTable(merges, config["model"]["end_of_word_suffix"])
        self._split = make_regex_splitter(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\s+"
        )
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self._split_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        self._normalise = lru_cache(2**16)(
            Tokenizer.from_str(description).normalizer.normalize_str
        )
        # The fast path covers characters that normalization only lowercases, regardless of context.
        # Capital sigma is excluded because Python lowercases it differently at the end of a word.
        nfc_stable = regex.findall(
            r"(?=\p{ccc=0})\p{NFC_QC=Y}", "".join(map(chr, range(0xD800)))
        )
        plain_chars = {
            char
            for char in nfc_stable
            if self._normalise(char) in (char.lower()[0], " ")
            and len(char.lower()) == 1
        }
        self._is_plain = (
            plain_chars - {"Σ", *(special[0] for special in special_tokens)}
        ).issuperset
        self._is_blank = regex.compile(r"\s").match

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count after each character of each text. Each distinct word is processed only once."""
        data, offsets = flatten_to_bytes(texts)
        words, word_offsets = split_and_dictionary_encode(
            data, offsets, NON_WHITESPACE_MASK[data] == 0
        )
        unique_words = words.dictionary.to_numpy(False)
        word_pieces = [
            self._pieces(word.lower()) if self._is_plain(word) else ()
            for word in unique_words
        ]
        get_deltas = {
            piece: self._piece_steps(piece)
            for piece in sorted(set(chain.from_iterable(word_pieces)))
        }.__getitem__
        word_deltas = [
            b"".join(map(get_deltas, pieces)) or self._odd_steps(word)
            for word, pieces in zip(unique_words, word_pieces, strict=True)
        ]
        deltas, byte_offsets = flatten_to_bytes(
            pa.array(word_deltas, pa.large_binary()).take(words.indices)
        )
        deltas = deltas.view(np.int32).copy()
        offsets = byte_offsets[word_offsets] // 4
        # Subtract each text's total from the next text's first delta, so a single cumsum resets at text boundaries.
        non_empty = np.flatnonzero(np.diff(offsets))
        deltas[offsets[non_empty[1:]]] -= segment_sums(deltas, offsets)[non_empty[:-1]]
        return to_list_array(np.cumsum(deltas, out=deltas), offsets)

    def _pieces(self, normalized: str) -> list[str]:
        """Split normalized text into pre-tokens and the whitespace between them."""
        return (
            [" ", normalized[1:]]
            if normalized[:1] == " " and normalized[1:].isalpha()
            else self._split(normalized)
        )

    def _piece_steps(self, piece: str) -> bytes:
        if piece.isspace() and self._is_blank(piece):
            return bytes(4 * len(piece))
        if piece in _LONG_CONTRACTIONS:
            return array(
                "i", [1, 1, sum(array("i", self._table.steps(piece))) - 2]
            ).tobytes()
        return self._table.steps(piece)

    def _odd_steps(self, word: str) -> bytes:
        """Return count deltas for a word that may contain special tokens. A partial special token counts as regular text."""
        counts, parts = [0], self._split_specials(word)
        for text, special_token in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            counts += (
                counts[-1] + self._ordinary_counts(text + special_token[:-1])
            ).tolist()
            if special_token:
                counts.append(counts[-len(special_token)] + 1)
        return np.diff(counts).astype(np.int32).tobytes()

    def _ordinary_counts(self, text: str) -> np.ndarray:
        normalized = []
        for grapheme in regex.findall(r"\X", text):
            grapheme_form = self._normalise(grapheme)
            char_forms = list(map(self._normalise, grapheme))
            normalized += (
                char_forms
                if "".join(char_forms) == grapheme_form
                else [grapheme_form, *[""] * (len(grapheme) - 1)]
            )
        deltas = np.frombuffer(
            b"".join(map(self._piece_steps, self._pieces("".join(normalized)))),
            np.int32,
        )
        return np.cumulative_sum(deltas, include_initial=True)[
            list(accumulate(map(len, normalized)))
        ]


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


@lru_cache(maxsize=2)
def _load_prefix_counter(description: str) -> PrefixCounter:
    return PrefixCounter(description)

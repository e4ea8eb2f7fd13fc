"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run ends.

The built index stores neither the text nor its suffix array, only a few integers per run and one bit per
row. Repetitive text has few runs. See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and
Optimal Text Searching in BWT-Runs Bounded Space", JACM 2020, and for matching statistics on such an index
Bannai, Gagie and I, "Refining the r-index", TCS 2020.
"""

from collections.abc import Sequence

import numpy as np

from wattweave.llm.arrays import sliding_uint64, lengths_to_offsets, run_start_mask

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 2**21 - 1
_TERMINATOR = 1


class RunLengthIndex:
    """An index of byte strings. Positions are offsets into their concatenation, with a terminator after each string."""

    def __init__(self, strings: Sequence[bytes]):
        self.offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        if self.offsets[-1] > MAX_BYTES:
            raise ValueError(f"one index takes at most {MAX_BYTES} bytes")
        data = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
        symbols = (
            np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.int16)
            + _TERMINATOR
        )[data]
        symbols[self.offsets[1:] - 1] = _TERMINATOR
        suffix_array = _suffix_array(symbols)
        bwt = np.pad(symbols, (1, 0))[suffix_array]

        is_run_start = run_start_mask(bwt)
        self.run_starts = np.flatnonzero(is_run_start).astype(np.int32)
        run_lengths = np.diff(self.run_starts, append=len(data))
        self.end_samples = suffix_array[self.run_starts + run_lengths - 1]
        self._start_bits = np.packbits(
            np.pad(is_run_start, (0, -len(data) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before_word = lengths_to_offsets(np.bitwise_count(self._start_bits))
        self._terminators = suffix_array[: len(strings)].copy()

        # Sorting the runs by symbol gives the first column, and hence the LF mapping that steps back one byte.
        run_symbols = bwt[self.run_starts]
        symbol_order = np.argsort(run_symbols, kind="stable")
        self._step_back, self._run_above, self._overlap_above = np.empty(
            (3, len(run_symbols)), np.int32
        )
        self._step_back[symbol_order] = (
            lengths_to_offsets(run_lengths[symbol_order])[:-1]
            - self.run_starts[symbol_order]
        )
        self._run_above[symbol_order] = np.roll(symbol_order, 1)
        self._overlap_above[:] = self._common_prefix(
            data, suffix_array[self.run_starts], self.end_samples[self._run_above]
        )
        self._overlap_above[run_symbols[self._run_above] != run_symbols] = -1
        # The text is cyclic, so stepping back from position 0 wraps around to the last terminator.
        self.end_samples[self.end_samples == 0] = len(data)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source position of each position's longest match among lexicographically smaller suffixes.

        Considering only smaller suffixes prevents self-matches and links all occurrences of a substring into a chain.
        Matches never extend past the end of a string. All strings are scanned in lockstep from right to left.
        Within a run, the match is extended by one byte. At the first row of a run it cannot be extended, so it
        jumps to the end sample of the nearest preceding run of the same byte.
        """
        lengths, sources = np.zeros((2, self.offsets[-1]), np.int32)
        string_lengths = np.diff(self.offsets) - 1
        longest_first = np.argsort(-string_lengths)
        row = np.argsort(self._terminators)[longest_first]
        position = self._terminators[row]
        source = self._terminators[row - 1]
        length = np.zeros(len(row), np.int32)
        for n_active in (
            len(string_lengths) - np.cumsum(np.bincount(string_lengths))[:-1]
        ):
            row = row[:n_active]
            position = position[:n_active] - 1
            run = self._run_of(row)
            is_run_start = row == self.run_starts[run]
            length = (
                np.where(is_run_start, self._overlap_above[run], length[:n_active]) + 1
            )
            source = (
                np.where(
                    is_run_start,
                    self.end_samples[self._run_above[run]],
                    source[:n_active],
                )
                - 1
            )
            row = row + self._step_back[run]
            lengths[position], sources[position] = length, source
        return lengths, sources

    def bytes_left(self) -> np.ndarray:
        """Return the number of bytes from each position to the end of its string."""
        return np.repeat(self.offsets[1:] - 1, np.diff(self.offsets)) - np.arange(
            self.offsets[-1]
        )

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        prefix_bits = self._start_bits[rows >> 6] << (63 - (rows & 63)).astype(
            np.uint64
        )
        return self._runs_before_word[rows >> 6] + np.bitwise_count(prefix_bits) - 1

    def _common_prefix(
        self, data: np.ndarray, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        words = sliding_uint64(data)
        remaining_bytes = self.bytes_left().astype(np.int32)
        max_lcp = np.minimum(remaining_bytes[positions_a], remaining_bytes[positions_b])
        lcp = np.zeros(len(positions_a), np.int32)
        active = np.arange(len(positions_a))
        offset = 0
        while len(active):
            diff_bits = (
                words[positions_a[active] + offset]
                ^ words[positions_b[active] + offset]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            offset += 8
            active = active[diff_bits == 0]
            active = active[max_lcp[active] > offset]
        return np.minimum(lcp, max_lcp)


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling. Each round sorts only the suffixes still tied."""
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length()
    position_bits = size.bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        entries = np.sort(keys << position_bits | suffixes)
        suffixes = entries & (1 << position_bits) - 1
        is_new_key = run_start_mask(entries >> position_bits)
        new_ranks = np.maximum.accumulate(rows * is_new_key) + 1
        suffix_array[rows], rank[suffixes] = suffixes, new_ranks
        tied = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            new_ranks[tied] << position_bits
            | rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array

"""Shared NumPy helpers that operators run on executors."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with SplitMix64. The mapping is bijective, so distinct values never collide."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer value into a new hash."""
    return mix64(hashes * GOLDEN_RATIO_64 + values.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and within-segment position of each element, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty], axis=0)
    return sums


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each byte offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find the root of each node in a forest by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to the connected components in ``roots`` and return the smallest node ID in each node's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        roots = find_roots(roots)
    return roots

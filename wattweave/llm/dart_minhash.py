"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a weight-by-time plane on which pseudorandom points (darts) are generated by a Poisson process.
A dart hits a set if it lies below the element's weight in that set. Darts are hashed to signature coordinates, and
each coordinate keeps its earliest hit, so two sets collide in a coordinate with probability equal to their weighted
Jaccard similarity.

Each plane is divided into strips of doubling width, and each strip into regions of unit area. Regions are only visited
up to the time by which every coordinate is expected to have a hit. For weights of at least 1 and k coordinates, the
cost is therefore the number of elements plus about k log k, rather than their product.
"""

import math
from collections.abc import Sequence

import numpy as np

from wattweave.llm.arrays import (
    hash_combine,
    expand_segments,
    lengths_to_offsets,
    mix64,
    run_start_mask,
)

# CDF of the Poisson distribution with mean 1, scaled to the range of a 32-bit random integer.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint64)
_REGIONS_PER_BATCH = 2**15


def compute_signatures(bags: Sequence[np.ndarray], n_coordinates: int) -> np.ndarray:
    """Return the earliest dart per (bag, coordinate). Bags must be sorted and non-empty; weights are element counts."""
    sizes = np.fromiter(map(len, bags), np.int64)
    hashes = np.concatenate(bags)
    bag_ids = np.repeat(np.arange(len(bags)), sizes)
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(bag_ids))
    weights = np.diff(run_starts, append=len(hashes))

    # Strip s covers the weights from 2^s - 1 to 2^(s + 1) - 1.
    element, strip = expand_segments(np.frexp(weights)[1])
    strip_bag_ids = bag_ids[run_starts][element]
    width = 2.0**strip
    seeds = hash_combine(hashes[run_starts][element], strip)
    fill_ratio = (weights[element] - (width - 1)) / width

    signatures = np.zeros((len(bags), n_coordinates), np.uint64)
    min_times = np.full(signatures.shape, np.inf)
    time_limit = n_coordinates * (math.log(n_coordinates) + 2) / sizes
    # Retry bags with a hit past the time limit, since an unvisited region could contain an earlier one.
    while len(
        pending := np.flatnonzero((min_times.max(axis=1) > time_limit)[strip_bag_ids])
    ):
        time_limit[strip_bag_ids[pending]] *= 1.5 if np.isfinite(min_times).any() else 1
        n_regions = np.ceil(time_limit[strip_bag_ids[pending]] * width[pending]).astype(
            np.int64
        )
        split_points = np.flatnonzero(
            run_start_mask(lengths_to_offsets(n_regions)[:-1] // _REGIONS_PER_BATCH)
        )[1:]
        for batch, counts in zip(
            np.split(pending, split_points),
            np.split(n_regions, split_points),
            strict=True,
        ):
            strip_idx, dart, region_time = _generate_darts(
                seeds[batch], counts, fill_ratio[batch]
            )
            flat_idx = strip_bag_ids[batch][strip_idx] * n_coordinates + (
                (dart >> 32) * n_coordinates >> 32
            ).view(np.int64)
            time = region_time / width[batch][strip_idx]
            np.minimum.at(min_times.ravel(), flat_idx, time)
            is_earliest = min_times.ravel()[flat_idx] == time
            signatures.ravel()[flat_idx[is_earliest]] = dart[is_earliest]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH key per (bag, band) by hashing the band index with that band's signature coordinates."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = hash_combine(keys, coordinates)
    return keys.view(np.int64)


def _generate_darts(
    seeds: np.ndarray, n_regions: np.ndarray, fill_ratio: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (strip index, dart id, time in regions) for darts below ``fill_ratio`` in each strip's first ``n_regions``."""
    strip, region = expand_segments(n_regions)
    region_seeds = hash_combine(seeds[strip], region)
    region_idx, dart_idx = expand_segments(
        np.searchsorted(_POISSON_CDF, region_seeds >> 32, "right")
    )
    dart_hash = hash_combine(region_seeds[region_idx], dart_idx)
    is_hit = (dart_hash >> 32) < fill_ratio[strip[region_idx]] * 2**32
    region_idx = region_idx[is_hit]
    dart_hash = dart_hash[is_hit]
    return (
        strip[region_idx],
        mix64(dart_hash),
        region[region_idx] + (dart_hash & 2**32 - 1) / 2**32,
    )

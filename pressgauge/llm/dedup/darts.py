"""DartMinHash: MinHash signatures for sparse weighted sets (Christiani, 2020).

An element of weight ``w`` covers a region of height ``w`` that is unbounded along the rank axis. The plane is tiled
with unit areas, and each area's hash determines the number and positions of its darts, identically for all sets.
A set processes the darts that hit its regions in rank order. Each dart maps to one signature coordinate, which keeps
the lowest-ranked dart. Two sets then match in a coordinate with probability equal to their weighted Jaccard
similarity, at a cost of about ``k log k`` plus the set's weight rather than their product.
"""

import math

import numpy as np

from pressgauge.llm import ragged
from pressgauge.llm.words import combine

NO_DART = np.iinfo(np.uint64).max
HASH_FIELD_RANGE = 2**16
# Lookup table from the low bits of an area's hash to its dart count, which is Poisson-distributed with mean 1.
POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum(
        [
            HASH_FIELD_RANGE / math.e / math.factorial(num_darts)
            for num_darts in range(12)
        ]
    ),
    np.arange(HASH_FIELD_RANGE) + 0.5,
).astype(np.uint8)


def split_unit_regions(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each element's region into unit-height stripes and return each stripe's hash and covered height."""
    stripe_counts = np.ceil(weights).astype(np.int64)
    levels = ragged.concat_ranges(0, stripe_counts)
    return combine(np.repeat(elements, stripe_counts), levels), np.minimum(
        np.repeat(weights, stripe_counts) - levels, 1
    )


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a signature of ``length`` darts per set. Sets are concatenated, with ``sizes`` distinct elements each."""
    stripe_hashes, heights = split_unit_regions(elements, weights)
    stripes_per_set = ragged.sums(np.ceil(weights).astype(np.int64), sizes, np.int64)
    stripe_offsets = ragged.offsets_from_lengths(stripes_per_set)
    total_weights = ragged.sums(weights, sizes)
    signatures = np.full((len(sizes), length), NO_DART)
    pending = np.flatnonzero(total_weights > 0)
    iteration = 0
    while len(pending):
        # This many ranks yield enough darts to fill every coordinate for most sets. The rest need another iteration.
        rank_counts = np.repeat(
            np.ceil(length * (math.log(length) + 2) / total_weights[pending]).astype(
                np.int64
            ),
            stripes_per_set[pending],
        )
        stripe_idx = np.repeat(
            ragged.concat_ranges(stripe_offsets[pending], stripes_per_set[pending]),
            rank_counts,
        )
        set_idx = np.repeat(np.repeat(pending, stripes_per_set[pending]), rank_counts)
        rank = ragged.concat_ranges(iteration * rank_counts, rank_counts).astype(
            np.uint64
        )
        area_hashes = combine(stripe_hashes[stripe_idx], rank)

        dart_counts = POISSON_DART_COUNTS[area_hashes.astype(np.uint16)]
        area_idx = ragged.owners(dart_counts)
        dart_hashes = combine(
            area_hashes[area_idx], ragged.concat_ranges(1, dart_counts)
        )
        # Dart hash layout, from low to high bits: signature coordinate, height, fractional part of the rank.
        coordinate = (
            dart_hashes.astype(np.uint16).astype(np.int64) * length // HASH_FIELD_RANGE
        )
        is_hit = (dart_hashes >> 16).astype(np.uint16) < HASH_FIELD_RANGE * heights[
            stripe_idx[area_idx]
        ]
        exact_rank = np.where(is_hit, rank[area_idx] << 32 | dart_hashes >> 32, NO_DART)
        np.minimum.at(
            signatures.ravel(), set_idx[area_idx] * length + coordinate, exact_rank
        )
        pending = pending[(signatures[pending] == NO_DART).any(axis=1)]
        iteration = iteration + 1
    return signatures

"""Compute pairwise intersection sizes between two blocks of sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pressgauge.llm import ragged

# Matrix multiplication processes roughly this many set pairs in the time it takes to count one pair individually.
MATMUL_SPEEDUP = 256
# Batch sizes that bound memory use: elements per matrix multiplication, and pairs per counting step.
STEP_ELEMENTS, STEP_PAIRS = 4096, 1 << 20


@dataclass(frozen=True)
class _Holders:
    """Inverted index from elements to sets, with posting lists stored in ``places`` at ``starts`` with ``counts``."""

    sets: int
    places: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListArray, codes: np.ndarray, elements: int) -> "_Holders":
        counts = np.bincount(codes, minlength=elements)
        set_ids = ragged.owners(sets.value_lengths().to_numpy())
        return cls(
            len(sets),
            set_ids[np.argsort(codes)],
            ragged.offsets_from_lengths(counts)[:-1],
            counts,
        )

    def listed(self, elements: np.ndarray) -> np.ndarray:
        return self.places[
            ragged.concat_ranges(self.starts[elements], self.counts[elements])
        ]

    def flagged(self, elements: np.ndarray) -> np.ndarray:
        incidence_matrix = np.zeros((len(elements), self.sets), np.float32)
        incidence_matrix[
            ragged.owners(self.counts[elements]), self.listed(elements)
        ] = 1
        return incidence_matrix


def intersection_sizes(sets: pa.ListArray, others: pa.ListArray) -> np.ndarray:
    """Return a matrix of exact intersection sizes, with rows for ``sets`` and columns for ``others``.

    Frequent elements are counted by matrix multiplication, and rare elements through their posting lists.
    """
    encoded = pa.concat_arrays([sets.flatten(), others.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(sets.flatten())])
    left_index, right_index = (
        _Holders.of(side, side_codes, len(encoded.dictionary))
        for side, side_codes in zip((sets, others), codes)
    )
    overlaps = np.zeros(left_index.sets * right_index.sets, np.int64)
    pair_counts = left_index.counts * right_index.counts
    is_frequent = pair_counts * MATMUL_SPEEDUP > len(overlaps)

    frequent_elements = np.flatnonzero(is_frequent)
    for batch in (
        frequent_elements[start : start + STEP_ELEMENTS]
        for start in range(0, len(frequent_elements), STEP_ELEMENTS)
    ):
        overlaps += (
            (left_index.flagged(batch).T @ right_index.flagged(batch))
            .astype(np.int64)
            .ravel()
        )

    rare_elements = np.flatnonzero(~is_frequent & (pair_counts > 0))
    for batch in (
        rare_elements[start:end]
        for start, end in ragged.groups(pair_counts[rare_elements], STEP_PAIRS)
    ):
        posting_elements = np.repeat(batch, left_index.counts[batch])
        flat_indices = np.repeat(
            left_index.listed(batch) * right_index.sets,
            right_index.counts[posting_elements],
        ) + right_index.listed(posting_elements)
        overlaps += np.bincount(flat_indices, minlength=len(overlaps))
    return overlaps.reshape(left_index.sets, right_index.sets)

"""Represent texts as weighted sets of word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pressgauge.llm import ragged
from pressgauge.llm.dedup.darts import compute_dart_signatures, split_unit_regions
from pressgauge.llm.words import GOLDEN_RATIO_64, Words, combine


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle ``hashes``, their occurrence counts (``weights``) and their number (``sizes``)."""

    hashes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build lowercase shingles of ``shingle_words`` words. A shorter or empty text yields a single shingle."""
        words = Words.of(texts)
        padded_offsets = ragged.offsets_from_lengths(words.counts + shingle_words)
        padded_word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_word_hashes[ragged.concat_ranges(padded_offsets[:-1], words.counts)] = (
            words.caseless_hashes()
        )
        shingle_counts = np.maximum(words.counts - shingle_words + 1, 1)
        starts = ragged.concat_ranges(padded_offsets[:-1], shingle_counts)
        text_offsets = ragged.offsets_from_lengths(shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            hashes = hashes * GOLDEN_RATIO_64 + padded_word_hashes[starts + offset]

        for text_hashes in np.split(hashes, text_offsets[1:-1]):
            text_hashes.sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[text_offsets[:-1]] = True
        weights = np.diff(np.flatnonzero(is_first), append=len(hashes))
        return cls(
            hashes[is_first], weights, ragged.sums(is_first, shingle_counts, np.int64)
        )

    def band_keys(self, bands: int, rows: int) -> pa.ListArray:
        """Return each text's LSH keys: one hash per band of ``rows`` signature values."""
        signatures = compute_dart_signatures(
            self.hashes, self.weights, self.sizes, bands * rows
        ).reshape(-1, rows)
        keys = np.tile(np.arange(bands, dtype=np.uint64), len(self.sizes))
        for row_values in signatures.T:
            keys = combine(keys, row_values)
        return ragged.to_list_array(
            keys.view(np.int64), np.full(len(self.sizes), bands)
        )

    def occurrences(self) -> pa.ListArray:
        """Return a distinct hash per shingle occurrence, so that plain Jaccard similarity equals the weighted one."""
        occurrence_hashes, _ = split_unit_regions(self.hashes, self.weights)
        return ragged.to_list_array(
            occurrence_hashes.view(np.int64),
            ragged.sums(self.weights, self.sizes, np.int64),
        )

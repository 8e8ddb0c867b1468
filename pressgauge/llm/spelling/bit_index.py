"""Find words at edit distance 1 with a bit-sliced index that compares 64 words per machine operation.

Each (position, letter) pair has a bitset marking the words with that letter at that position. Scanning a query word
letter by letter updates the set of exact prefix matches and the sets of matches with one edit in parallel (Wu and
Manber, 1992). After an insertion or deletion, the comparison continues with positions shifted by one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm import ragged

LANE_BITS = 64
# Padding for positions past the end of a word. Larger than any valid code point.
PAD_CODE_POINT = 0x110000
# Entry ``n`` has its lowest ``n`` bits set.
LOW_BIT_MASKS = np.array([2**bits - 1 for bits in range(LANE_BITS + 1)], np.uint64)
NOBODY = LOW_BIT_MASKS[0]
EVERYBODY = LOW_BIT_MASKS[-1]


class PositionIndex:
    """Bitset index over words of ``length`` or ``length + 1`` letters. Each bitset is a row of 64-bit lanes."""

    def __init__(self, words: pa.Array, length: int):
        self.length = length
        word_lengths = pc.utf8_length(words).to_numpy()
        self.is_longer = word_lengths > length
        letters = np.full((length + 2, len(words)), PAD_CODE_POINT)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        letters[ragged.concat_ranges(0, word_lengths), ragged.owners(word_lengths)] = (
            code_points
        )

        # Only (position, letter) pairs that occur get a bitset. All others map to a trailing empty bitset.
        position_offsets = np.arange(length + 2)[:, None] * (PAD_CODE_POINT + 1)
        self._slots, self._same = np.unique(
            position_offsets + letters, return_inverse=True
        )
        self._one_later = self._rows_of(position_offsets[1:] + letters[:-1])
        self._one_earlier = self._rows_of(position_offsets[:-1] + letters[1:])
        self.bitsets = np.zeros(
            (len(self._slots) + 1, -(-len(words) // LANE_BITS)), np.uint64
        )
        lane_idx, bit_idx = np.divmod(np.arange(len(words)), LANE_BITS)
        flat_idx = self._same * self.bitsets.shape[1] + lane_idx
        np.add.at(
            self.bitsets.ravel(),
            flat_idx.ravel(),
            np.tile(LOW_BIT_MASKS[bit_idx] + 1, length + 2),
        )

    def near_words(
        self, group_sizes: np.ndarray, allow_append: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's number of neighbours at edit distance 1 in its group, and the index of the first, if any.

        Groups are contiguous. Two words of ``length + 1`` letters are never neighbours, and an extra trailing letter
        counts as a match only where ``allow_append`` is true.
        """
        offsets = ragged.offsets_from_lengths(group_sizes)
        group_starts = np.repeat(offsets[:-1], group_sizes)
        group_ends = np.repeat(offsets[1:], group_sizes)
        lane_counts = (group_ends - 1) // LANE_BITS - group_starts // LANE_BITS + 1
        word_idx, lane_idx = ragged.owners(lane_counts), ragged.concat_ranges(
            group_starts // LANE_BITS, lane_counts
        )

        def gather_lanes(rows: np.ndarray) -> np.ndarray:
            return self.bitsets.take(rows[word_idx] * self.bitsets.shape[1] + lane_idx)

        def mask_below(bounds: np.ndarray) -> np.ndarray:
            return LOW_BIT_MASKS[
                np.clip(bounds[word_idx] - lane_idx * LANE_BITS, 0, LANE_BITS)
            ]

        longer_mask = np.packbits(
            np.pad(self.is_longer, (0, -len(group_starts) % LANE_BITS)),
            bitorder="little",
        ).view("<u8")
        exact = (
            mask_below(group_ends)
            & ~mask_below(group_starts)
            & np.where(self.is_longer[word_idx], ~longer_mask[lane_idx], EVERYBODY)
        )
        exact &= mask_below(np.arange(len(group_starts))) | ~mask_below(
            np.arange(len(group_starts)) + 1
        )
        substituted = inserted = deleted = NOBODY
        for position in range(self.length + 1):
            if position == self.length:
                exact[~allow_append[word_idx]] = NOBODY
            letter_matches = gather_lanes(self._same[position])
            first_mismatch = exact & ~letter_matches
            substituted = substituted & letter_matches | first_mismatch
            inserted = (inserted | first_mismatch) & gather_lanes(
                self._one_later[position]
            )
            deleted = (deleted | first_mismatch) & gather_lanes(
                self._one_earlier[position]
            )
            exact &= letter_matches
            # Self-matches are excluded, so most lanes are empty after a few letters and can be pruned.
            active = np.flatnonzero(exact | substituted | inserted | deleted)
            word_idx, lane_idx = word_idx[active], lane_idx[active]
            exact, substituted, inserted, deleted = (
                bits[active] for bits in (exact, substituted, inserted, deleted)
            )
            if not len(active):
                break

        neighbours = substituted | inserted | deleted
        counts = np.zeros(len(group_starts), np.int64)
        first_neighbour_idx = np.full(len(group_starts), len(group_starts) - 1)
        np.add.at(counts, word_idx, np.bitwise_count(neighbours).astype(np.int64))
        np.minimum.at(
            first_neighbour_idx,
            word_idx,
            lane_idx * LANE_BITS + np.bitwise_count(~neighbours & (neighbours - 1)),
        )
        return counts, first_neighbour_idx

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self._slots, keys)
        return np.where(
            self._slots.take(rows, mode="clip") == keys, rows, len(self._slots)
        )

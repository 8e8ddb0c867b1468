"""Vectorized BPE encoding that applies the vocabulary's merges to a batch of words in rank order.

All words are concatenated into one linked list of tokens. An inverted index maps each mergeable token pair to its
positions, so a merge is applied to all words at once and only the pairs to the left and right of the merged tokens
need reindexing. Entries invalidated by an earlier merge are skipped when they are dequeued.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm import ragged
from pressgauge.llm.bpe.ranks import NO_TOKEN, Ranks
from pressgauge.llm.words import to_utf8_bytes

# Enqueue the initial pairs in chunks of this size to keep intermediate arrays small.
ENQUEUE_CHUNK_SIZE = 1 << 18


def encode_words(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    """Encode each word as token ids, merging the lowest-ranked pair first and breaking ties from the left.

    A word that is already in the vocabulary maps directly to its token, even if no merge produces it.
    """
    word_ids = pc.index_in(words, ranks.tokens).fill_null(NO_TOKEN).to_numpy()
    data, lengths = to_utf8_bytes(pc.if_else(word_ids == NO_TOKEN, words, b"\0"))
    tokens = ranks.of_byte[data]
    offsets = ragged.offsets_from_lengths(lengths)
    tokens[offsets[:-1][word_ids != NO_TOKEN]] = word_ids[word_ids != NO_TOKEN]

    # Insert a separator before and after each word to prevent merges across word boundaries.
    merged = _MergeState(np.insert(tokens, offsets, NO_TOKEN), ranks).run()
    remaining = np.flatnonzero(merged != NO_TOKEN)
    return ragged.to_list_array(
        merged[remaining],
        np.diff(np.searchsorted(remaining, offsets + np.arange(len(offsets)))),
    )


class _MergeState:
    """Token list and merge queue. A token is stored at its first byte's position; its other bytes hold ``NO_TOKEN``."""

    def __init__(self, tokens: np.ndarray, ranks: Ranks):
        self.tokens = tokens
        self.ranks = ranks
        self.gaps = np.flatnonzero(tokens == NO_TOKEN)
        all_positions = np.arange(len(tokens), dtype=np.int32)
        self.previous = all_positions - 1
        self.following = all_positions + 1
        # Pairs are keyed by the token they merge into, whose id is also their priority in the heap.
        self.positions: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(tokens), ENQUEUE_CHUNK_SIZE):
            self._file_pairs(all_positions[:-1][start : start + ENQUEUE_CHUNK_SIZE])

    def run(self) -> np.ndarray:
        while self.due:
            token = heapq.heappop(self.due)
            left, right = self.ranks.parts[token]
            queued = np.concatenate(self.positions.pop(token), dtype=np.intp)
            positions = queued[
                (self.tokens[queued] == left)
                & (self.tokens[self.following[queued]] == right)
            ]
            if len(positions) > 1 and self.ranks.overtaken[token]:
                positions = self._first_of_each_word(np.unique(positions))
            elif len(positions) > 1 and left == right:
                positions = self._without_overlaps(np.unique(positions))
            if len(positions):
                self._merge(positions, token)
        return self.tokens

    def _merge(self, positions: np.ndarray, token: int) -> None:
        removed = self.following[positions]
        successors = self.following[removed]
        predecessors = self.previous[positions]
        self.tokens[positions], self.tokens[removed] = token, NO_TOKEN
        self.following[positions], self.previous[successors] = successors, positions
        # When two merges are adjacent, the predecessor was just removed, so their pair is enqueued only once.
        self._file_pairs(np.concatenate([predecessors, positions]))

    def _file_pairs(self, positions: np.ndarray) -> None:
        merges = self.ranks.merges_of(
            self.tokens[positions], self.tokens[self.following[positions]]
        )
        mergeable = (merges != NO_TOKEN).nonzero()[0]
        if not len(mergeable):
            return
        order = mergeable[merges[mergeable].argsort()]
        positions = positions[order]
        merges = merges[order]
        starts = [0, *((merges[1:] != merges[:-1]).nonzero()[0] + 1).tolist()]
        for token, start, end in zip(
            merges[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if token not in self.positions:
                heapq.heappush(self.due, token)
            self.positions.setdefault(token, []).append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs by keeping every second pair, from the left, in each run of identical tokens."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _first_of_each_word(self, positions: np.ndarray) -> np.ndarray:
        """Keep each word's first pair. Requeue the rest, as a newly enabled lower-ranked merge may consume them."""
        is_first = np.diff(self.gaps.searchsorted(positions), prepend=-1) > 0
        self._file_pairs(positions[~is_first])
        return positions[is_first]

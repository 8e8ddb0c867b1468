"""Sort keys for scored pairs, and the scan that extracts hard negatives from the sorted keys."""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# Anchor id, score, is_negative flag and row id, packed big-endian and unsigned so that keys sort as raw bytes.
SORT_KEY_FORMAT = ">QQ?Q"
ANCHOR_BYTES, OFFSET = 8, 2**63


@dataclass(frozen=True)
class MiningConfig:
    """Criteria for selecting training triplets.

    Each of an anchor's top ``positives`` same-label rows defines a window from ``least_percent`` to ``most_percent`` of
    its score. The top ``negatives`` rows with other labels in that window are hard negatives: similar enough to be
    informative, but not so similar that they are probably mislabelled. A score below 0 has an empty window.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent < self.most_percent <= 100
        ):
            raise ValueError(
                "Ask for at least one positive and negative, and a window within 0 to 100 percent"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper score bounds for the negatives of this positive."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


class Triplet(NamedTuple):
    anchor_id: int
    positive_id: int
    rank: int
    negative_id: int
    positive_score: int
    negative_score: int


@dataclass
class _Window:
    positive_id: int
    positive_score: int
    least: int
    most: int
    emitted: int = 0


def pack_sort_key(anchor_id: int, score: int, is_negative: bool, row_id: int) -> bytes:
    """Pack a key that sorts by anchor, descending score and id. Positives win ties so their windows open in time."""
    return struct.pack(
        SORT_KEY_FORMAT,
        anchor_id + OFFSET,
        OFFSET - 1 - score,
        is_negative,
        row_id + OFFSET,
    )


def unpack_sort_key(key: bytes) -> tuple[int, int, bool, int]:
    unsigned_anchor_id, inverted_score, is_negative, unsigned_row_id = struct.unpack(
        SORT_KEY_FORMAT, key
    )
    return (
        unsigned_anchor_id - OFFSET,
        OFFSET - 1 - inverted_score,
        is_negative,
        unsigned_row_id - OFFSET,
    )


def scan_windows(
    sorted_keys: Iterable[bytes], hardness: MiningConfig
) -> Iterator[Triplet]:
    """Yield triplets in one pass. Only the open windows are held in memory, however many pairs an anchor has."""
    for anchor_id, pairs in groupby(map(unpack_sort_key, sorted_keys), itemgetter(0)):
        windows: list[_Window] = []
        for _, score, is_negative, row_id in pairs:
            if not is_negative:
                if len(windows) < hardness.positives:
                    windows.append(_Window(row_id, score, *hardness.window(score)))
                continue
            for window in windows:
                if (
                    window.emitted < hardness.negatives
                    and window.least <= score <= window.most
                ):
                    window.emitted += 1
                    yield Triplet(
                        anchor_id,
                        window.positive_id,
                        window.emitted,
                        row_id,
                        window.positive_score,
                        score,
                    )

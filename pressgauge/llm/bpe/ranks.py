"""A byte-level BPE vocabulary in which a token's id is also the rank of the merge that produces it."""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

# The vocabulary is shipped to every task. Published vocabularies are a few megabytes with a few hundred thousand ids.
MAX_FILE_BYTES, MAX_IDS = 64 << 20, 1 << 22
NO_TOKEN = -1


@dataclass(frozen=True)
class Ranks:
    """Lookup tables for BPE encoding.

    ``tokens`` maps ids to bytes, ``of_byte`` maps single bytes to ids, and ``parts`` holds the two ids that merge into
    each token. ``pairs`` holds the sorted keys of those pairs and ``merged`` the resulting tokens. ``overtaken`` flags
    tokens that are part of a lower-ranked token, which only happens in vocabularies extended after training.
    """

    tokens: pa.Array
    of_byte: np.ndarray
    parts: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    overtaken: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> "Ranks":
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than the {MAX_FILE_BYTES:,} bytes that a vocabulary may take"
            )
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Ranks":
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(tokens_by_id) < len(ranks)
            or min(tokens_by_id) < 0
            or max(tokens_by_id) >= MAX_IDS
        ):
            raise ValueError(
                f"Ranks must be distinct numbers from 0 to {MAX_IDS - 1:,}"
            )
        tokens = [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
        parts = np.array([_find_last_merge(token or b"", ranks) for token in tokens])
        merged_ids = np.flatnonzero(parts[:, 0] != NO_TOKEN)
        merged_ids = merged_ids[np.argsort(_encode_pairs(*parts[merged_ids].T))]
        has_lower_ranked_parent = np.isin(
            np.arange(len(tokens)), parts[parts > np.arange(len(tokens))[:, None]]
        )
        byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        # Append a sentinel key that matches no pair, so binary search always returns a valid index.
        pair_keys = np.append(
            _encode_pairs(*parts[merged_ids].T), np.iinfo(np.int64).max
        )
        return cls(
            pa.array(tokens, pa.binary()),
            byte_to_id,
            parts,
            pair_keys,
            np.append(merged_ids, NO_TOKEN),
            has_lower_ranked_parent,
        )

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token that each adjacent pair merges into, or ``NO_TOKEN`` if it has no merge."""
        keys = _encode_pairs(left, right)
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], NO_TOKEN)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack id pairs into int64 keys. If either id is ``NO_TOKEN``, the key is negative and matches no merge."""
    return left.astype(np.int64) * MAX_IDS | right


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Run BPE on a token's bytes and return the ids of the final pair, or ``NO_TOKEN`` twice if there is none.

    Rank files do not store these pairs. Merges within a byte span happen in the same order in any word, so no other
    pair can produce this token.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        adjacent_pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
        if not (
            candidates := [
                (ranks[pair], i) for i, pair in adjacent_pairs if pair in ranks
            ]
        ):
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (
        (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else (NO_TOKEN, NO_TOKEN)
    )

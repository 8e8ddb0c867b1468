"""Convert texts to hashed terms, ignoring case and punctuation, and split them into fixed-length passages."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm import ragged
from pressgauge.llm.words import Words, from_utf8_bytes, to_utf8_bytes

# Number of hash buckets for terms. One extra bucket, ``BLANK``, pads the passages of short texts.
BUCKETS = BLANK = 2**18
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Scripts written without spaces, where each character is treated as a term, and their punctuation.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
CJK_PUNCTUATION_PATTERN = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}！-／：-＠［-｀｛-･]"


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every term in the texts, and the term count of each text."""
    data, lengths = to_utf8_bytes(texts)
    data = np.frombuffer(bytearray(data).translate(PUNCTUATION_TO_SPACE), np.uint8)
    # U+0080 to U+00BF and U+2000 to U+203F contain the other common spaces, quotes, dashes and symbols.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    data[c2_starts[:, None] + np.arange(2)] = data[
        e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)
    ] = ord(" ")
    normalized = from_utf8_bytes(data, ragged.offsets_from_lengths(lengths))
    if data.max(initial=0) >= 0xE0:
        normalized = pc.replace_substring_regex(
            pc.replace_substring_regex(normalized, CJK_PUNCTUATION_PATTERN, " "),
            UNSPACED_SCRIPT_PATTERN,
            r" \0 ",
        )
    words = Words.of(normalized)
    return words.caseless_hashes(), words.counts


@dataclass(frozen=True)
class Passages:
    """Per-passage arrays: source ``text`` index, ``start`` offset in the flat term array, and sorted ``buckets``."""

    text: np.ndarray
    start: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, counts: np.ndarray, length: int, stride: int
    ) -> "Passages":
        """Build sliding windows that cover every term. Each text's last window is shifted back to full length."""
        max_start = np.maximum(counts - length, 0)
        passage_counts = np.where(counts > 0, -(-max_start // stride) + 1, 0)
        text_indices = ragged.owners(passage_counts)
        starts = ragged.offsets_from_lengths(counts)[text_indices] + np.minimum(
            stride * ragged.concat_ranges(0, passage_counts), max_start[text_indices]
        )
        padded = np.pad((terms % BUCKETS).astype(np.int32), (0, length))
        buckets = np.lib.stride_tricks.sliding_window_view(padded, length)[starts]
        buckets[np.arange(length) >= counts[text_indices, None]] = BLANK
        return cls(text_indices, starts, np.sort(buckets, axis=1))


def count_prior_occurrences(buckets: np.ndarray) -> np.ndarray:
    """Count, for each entry, the equal values that precede it in its row. Rows must be sorted."""
    col_indices = np.arange(buckets.shape[1], dtype=np.int32)
    return col_indices - np.maximum.accumulate(
        col_indices * (np.diff(buckets, axis=1, prepend=np.int32(-1)) != 0), axis=1
    )

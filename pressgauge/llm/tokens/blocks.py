"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of ``BLOCK_SIZE``. Each block occupies a whole number of little-endian 32-bit words,
packed least significant bit first:

======================  ======================================================================
32 bits                 block minimum, subtracted from every value to give its residual
4 x 8 bits              ``width``, ``high_width``, the number of exceptions, and zero
``BLOCK_SIZE`` x width  low bits of every residual
8 + high_width each     exceptions (residuals wider than ``width``): position, then high bits
======================  ======================================================================
"""

import math

import numpy as np

from pressgauge.llm import ragged

BLOCK_SIZE = 256
HEADER_BITS, PLACE_BITS = 64, 8
WORD_DTYPE = np.dtype("<u4")


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words of all blocks and each block's word count. The last block is padded with its last value.

    Each block uses the smallest bit width that fits ``percentile`` percent of its residuals.
    """
    blocks = (
        np.pad(values, (0, -len(values) % BLOCK_SIZE), mode="edge")
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    minimum = blocks.min(axis=1)
    residuals = blocks - minimum[:, None]
    sorted_residuals = np.sort(residuals, axis=1)
    width = _bit_length(
        sorted_residuals[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    high_width = _bit_length(sorted_residuals[:, -1]) - width
    low_mask = _bit_mask(width).astype(np.uint32)[:, None]

    block_idx, positions = np.divmod(np.flatnonzero(residuals > low_mask), BLOCK_SIZE)
    exception_counts = np.bincount(block_idx, minlength=len(blocks))
    word_counts = (
        HEADER_BITS
        + BLOCK_SIZE * width
        + exception_counts * (PLACE_BITS + high_width)
        + 31
    ) // 32
    block_starts = ragged.offsets_from_lengths(word_counts)[:-1]
    value_offsets, exception_offsets = _field_positions(
        block_starts, width, high_width, exception_counts
    )

    # Each 64-bit entry accumulates the fields that start in one word. Its upper 32 bits carry into the next word.
    words64 = np.zeros(word_counts.sum(), np.int64)
    words64[block_starts], words64[block_starts + 1] = (
        minimum,
        width | high_width << 8 | exception_counts << 16,
    )
    for bit_offsets, fields in (
        (value_offsets.ravel(), (residuals & low_mask).ravel()),
        (exception_offsets, positions),
        (
            exception_offsets + PLACE_BITS,
            residuals[block_idx, positions] >> width[block_idx],
        ),
    ):
        np.add.at(words64, bit_offsets >> 5, fields << (bit_offsets & 31))
    words64[1:] |= words64[:-1] >> 32
    return words64.astype(WORD_DTYPE), word_counts


def decode_blocks(words: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the word offsets ``block_starts`` into a flat array of values."""
    words64 = words.astype(np.int64)
    width, high_width, exception_counts = (
        words64[block_starts + 1] >> shift & 0xFF for shift in (0, 8, 16)
    )
    words64[:-1] |= words64[1:] << 32

    def unpack_fields(bit_offsets: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return words64[bit_offsets >> 5] >> (bit_offsets & 31) & _bit_mask(widths)

    value_offsets, exception_offsets = _field_positions(
        block_starts, width, high_width, exception_counts
    )
    residuals = unpack_fields(value_offsets, width[:, None])
    block_idx = ragged.owners(exception_counts)
    high_bits = unpack_fields(exception_offsets + PLACE_BITS, high_width[block_idx])
    residuals[block_idx, unpack_fields(exception_offsets, PLACE_BITS)] |= (
        high_bits << width[block_idx]
    )
    return (residuals.astype(WORD_DTYPE) + words[block_starts][:, None]).ravel()


def _field_positions(
    block_starts: np.ndarray,
    width: np.ndarray,
    high_width: np.ndarray,
    exception_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit offsets of the packed values (one row per block) and of the exceptions."""
    payload_starts = 32 * block_starts + HEADER_BITS
    block_idx = ragged.owners(exception_counts)
    # Point zero-width fields into the header to stay in bounds, since the block may have no payload.
    value_offsets = (payload_starts - (width == 0))[:, None] + width[
        :, None
    ] * np.arange(BLOCK_SIZE)
    exception_offsets = (payload_starts + BLOCK_SIZE * width)[
        block_idx
    ] + ragged.concat_ranges(0, exception_counts) * (PLACE_BITS + high_width)[block_idx]
    return value_offsets, exception_offsets


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _bit_mask(widths: np.ndarray | int) -> np.ndarray:
    return (np.int64(1) << widths) - 1

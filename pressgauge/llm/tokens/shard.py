"""Reader and writer for a token ID shard file. All values are little-endian.

===========  ====================================================================================================
blocks       the concatenated token IDs of all documents, encoded as described in the ``blocks`` module
block index  int64: the start offset of each block in words, followed by the end offset of the last block
documents    per document: ``doc_id`` int64, ``has_id`` uint8 (0 for a null ID) and ``n_tokens`` int64
footer       int64: the block count and the document count, followed by ``MAGIC``
===========  ====================================================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from pressgauge.llm import ragged
from pressgauge.llm.tokens.blocks import (
    BLOCK_SIZE,
    WORD_DTYPE,
    decode_blocks,
    encode_blocks,
)

MAGIC = b"PFORIDS1"
FOOTER_FORMAT = "<qq8s"
INDEX_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
# Number of token IDs encoded at a time, sized so that intermediate arrays fit in the CPU cache.
CHUNK_SIZE = 256 * BLOCK_SIZE


class ShardWriter:
    """Append documents to a stream, buffering only the block index, the document table and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, WORD_DTYPE)
        self._block_sizes = [np.empty(0, INDEX_DTYPE)]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        columns = (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            token_counts,
        )
        self._documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE))
        token_ids = np.concatenate([self._waiting, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % BLOCK_SIZE
        self._write_blocks(token_ids[:aligned_length])
        self._waiting = token_ids[aligned_length:].copy()

    def finish(self) -> np.ndarray:
        """Flush buffered token IDs, write the metadata and footer, and return the document table."""
        self._write_blocks(self._waiting)
        block_sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self._stream.write(
            ragged.offsets_from_lengths(block_sizes).astype(INDEX_DTYPE).tobytes()
        )
        self._stream.write(documents.tobytes())
        self._stream.write(
            struct.pack(FOOTER_FORMAT, len(block_sizes), len(documents), MAGIC)
        )
        return documents

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), CHUNK_SIZE):
            words, block_sizes = encode_blocks(
                token_ids[start : start + CHUNK_SIZE], self._percentile
            )
            self._stream.write(words.tobytes())
            self._block_sizes.append(block_sizes)


class ShardReader:
    """Random-access shard reader that fetches only the blocks covering the requested range of token IDs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - struct.calcsize(FOOTER_FORMAT)
        if (
            footer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("Not a complete file of token ids")
        n_blocks, n_docs, _ = struct.unpack(
            FOOTER_FORMAT, file.read_at(struct.calcsize(FOOTER_FORMAT), footer_offset)
        )
        docs_offset = footer_offset - n_docs * DOCUMENT_DTYPE.itemsize
        self.documents = self._array(DOCUMENT_DTYPE, docs_offset, n_docs)
        self._block_starts = self._array(
            INDEX_DTYPE,
            docs_offset - (n_blocks + 1) * INDEX_DTYPE.itemsize,
            n_blocks + 1,
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs from position ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self._block_starts[
            start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        words = self._array(
            WORD_DTYPE, offsets[0] * WORD_DTYPE.itemsize, offsets[-1] - offsets[0]
        )
        return decode_blocks(words, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def _array(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)

"""Encode a DataFrame's texts as token ids, and decode ids back to bytes. Neither operation needs a shuffle.

Each task buffers a large block of text, pre-tokenizes it into words, applies the BPE merges once per distinct word, and
then looks up the token ids for each text's words.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from pressgauge.llm import ragged
from pressgauge.llm.batches import SLICE_BYTES, Batches, map_batches, slice_text_batches
from pressgauge.llm.bpe.ranks import Ranks
from pressgauge.llm.bpe.replay import encode_words
from pressgauge.llm.bpe.splitting import SPLIT_PATTERN, split_texts
from pressgauge.llm.corpus import select_texts
from pressgauge.sources.sizing import repartition_if_small

# Bytes of text buffered per merge pass. A larger buffer has fewer distinct words per byte but uses more memory.
MERGE_BUFFER_BYTES = 16 << 20


def encode_texts(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    replay_bytes: int = MERGE_BUFFER_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each input row, encoding each match of ``pattern`` independently.

    Special tokens are encoded as ordinary text. Null or empty text yields no ids, and invalid UTF-8 is read as
    replacement characters. Texts and words have no length limit. Rows with a null ``doc_id`` and duplicate rows are
    preserved, empty input yields empty output, and other columns are ignored.
    """

    def encode(batches: Batches) -> Batches:
        buffer = _TextBuffer(pattern)
        for chunk in slice_text_batches(batches, min(SLICE_BYTES, replay_bytes)):
            buffer.add(chunk)
            if buffer.size >= replay_bytes:
                yield from buffer.encoded(ranks)
                buffer = _TextBuffer(pattern)
        yield from buffer.encoded(ranks)

    return map_batches(
        repartition_if_small(select_texts(documents)),
        encode,
        "doc_id long, ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids`` into a new or replaced ``decoded`` column, preserving all other columns.

    The output is binary because a slice of ids may end mid-character. An empty array yields empty bytes. A null array,
    or one with a null or unknown id, yields null. Rows decode independently, regardless of length, count or duplicates.
    """
    tokens = ranks.tokens

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in ragged.groups(lengths, SLICE_BYTES // 4):
                chunk = batch.slice(start, end - start)
                ids = chunk["ids"].flatten().fill_null(-1).to_numpy()
                token_bytes = tokens.take(
                    pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
                )
                decoded = pc.binary_join(
                    ragged.to_list_array(token_bytes, lengths[start:end]), b""
                )
                yield chunk.append_column(
                    "decoded", pc.if_else(chunk["ids"].is_valid(), decoded, None)
                )

    input_df = encoded_df.drop("decoded").withColumn(
        "ids", col("ids").try_cast("array<int>")
    )
    return map_batches(
        input_df,
        decode,
        StructType([*input_df.schema, StructField("decoded", BinaryType())]),
    )


class _TextBuffer:
    """Buffer of texts awaiting a BPE merge pass, dictionary-encoded as word indices."""

    def __init__(self, pattern: str):
        self.size = 0
        self._pattern = pattern
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._pieces: list[tuple[list[int | None], np.ndarray, np.ndarray]] = []

    def add(self, chunk: pa.RecordBatch) -> None:
        get_index = self._numbers.__getitem__
        word_indices = [
            np.fromiter(map(get_index, words), np.int32)
            for words in split_texts(chunk["text"], self._pattern)
        ]
        word_counts = np.fromiter(map(len, word_indices), np.int64)
        self._pieces.append(
            (chunk["doc_id"].to_pylist(), np.concatenate(word_indices), word_counts)
        )
        self.size += chunk.nbytes

    def encoded(self, ranks: Ranks) -> Batches:
        distinct_words = pa.array(list(self._numbers), pa.string()).cast(pa.binary())
        self._numbers.clear()
        token_ids_by_word = encode_words(distinct_words, ranks)
        for doc_ids, word_indices, word_counts in self._pieces:
            encoded_words = token_ids_by_word.take(word_indices)
            lengths = ragged.sums(
                encoded_words.value_lengths().to_numpy(), word_counts, np.int64
            )
            ids = ragged.to_list_array(encoded_words.flatten(), lengths)
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids})

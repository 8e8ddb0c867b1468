"""Read and write a corpus as an ordered stream of token ids, stored as one shard file per task plus a manifest."""

import itertools
import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pressgauge.llm import ragged
from pressgauge.llm.batches import map_batches, slice_text_batches
from pressgauge.llm.corpus import select_texts
from pressgauge.llm.tokens.blocks import WORD_DTYPE
from pressgauge.llm.tokens.encoder import TokenEncoder
from pressgauge.llm.tokens.shard import CHUNK_SIZE, ShardReader, ShardWriter
from pressgauge.session import MAX_PARTITIONS
from pressgauge.sources.files import Folder
from pressgauge.sources.sizing import cores, count_files, estimate_task_count

MANIFEST, SHARDS = "manifest", "shards"
# Target input size per task. Each task encodes a distinct word once, so larger tasks save work but use more memory.
SHARD_INPUT_BYTES = 16 << 20


def write_token_ids(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Each task writes a range of documents to a uniquely named file. The manifest is committed last and lists only files
    from successful attempts, so readers never see partial output from a lost executor or an aborted run.
    ``output_dir`` must not already contain a manifest. ``percentile`` is the percentage of each block's ids that are
    packed without an exception.

    Null or empty texts produce only the end id. Long texts are never truncated and span as many blocks as needed.
    Null ids sort first, ties are ordered by text, and duplicate rows are preserved. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    shards_uri = (Folder(documents.sparkSession, output_dir) / SHARDS).uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = slice_text_batches(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        encoder = TokenEncoder(tokenizer_json)
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.pfor"
        fs, path = _resolve_file_system(shards_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(stream, percentile)
            for batch in itertools.chain([first_batch], text_batches):
                ids, token_counts = encoder.encode(batch["text"])
                writer.append(
                    batch["doc_id"],
                    np.insert(ids, np.cumsum(token_counts), end_id),
                    token_counts + 1,
                )
            doc_index = writer.finish()
        manifest_entry = {
            "part": partition_id,
            "file": file_name,
            "n_documents": len(doc_index),
            "n_tokens": doc_index["n_tokens"].sum(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])

    sorted_df = _range_partition_by_id(documents).sortWithinPartitions("doc_id", "text")
    manifest_df = map_batches(
        sorted_df,
        write_shard,
        "part long, file string, n_documents long, n_tokens long",
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        f"{output_dir}/{MANIFEST}"
    )


def read_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    shards_uri = (Folder(spark, input_dir) / SHARDS).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(shards_uri)
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _documents(ShardReader(file), shard["start"])

    manifest_df = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _range_partition_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition the texts by ``doc_id``. Size partitions from the input files, or let Spark decide if there are none."""
    if not count_files(documents):
        return select_texts(documents).repartitionByRange("doc_id")
    n_partitions = min(
        estimate_task_count(documents, SHARD_INPUT_BYTES), MAX_PARTITIONS
    )
    return select_texts(documents).repartitionByRange(
        max(cores(documents.sparkSession), n_partitions), "doc_id"
    )


def _documents(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    token_offsets = ragged.offsets_from_lengths(reader.documents["n_tokens"])
    for start, stop in ragged.groups(reader.documents["n_tokens"], 2 * CHUNK_SIZE):
        doc_index = reader.documents[start:stop]
        ids = reader.ids(token_offsets[start], token_offsets[stop])
        byte_offsets = (
            WORD_DTYPE.itemsize * ragged.offsets_from_lengths(doc_index["n_tokens"])
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_index["doc_id"].copy(), mask=~doc_index["has_id"]
                ),
                "start": shard_start + token_offsets[start:stop],
                "n_tokens": doc_index["n_tokens"].copy(),
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(doc_index),
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                ),
            }
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

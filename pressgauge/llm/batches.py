"""Helpers for running NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressgauge.llm import ragged

# Intermediate arrays are tens of times larger than the text. This size keeps them small and mostly in CPU cache.
SLICE_BYTES = 1 << 20
# Minimum size counted per row, even for empty text, because some arrays have a fixed per-row overhead.
ROW_BYTES = 512
# The JVM and Python each hold several copies of a batch, and a batch of texts is tens of megabytes by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to full-text rows, capping the session's Arrow batch size unless it is already set."""
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for start, end in ragged.groups(
            pc.binary_length(batch["text"]).to_numpy().clip(ROW_BYTES), max_bytes
        ):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Any]],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``output_ddl``. ``func`` returns one value per text for each column."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def append_columns(batches: Batches) -> Batches:
        for chunk in slice_text_batches(batches, max_bytes):
            computed = pa.RecordBatch.from_pydict(func(chunk["text"]), arrow_schema)
            columns = [*chunk.select(passthrough_names).columns, *computed.columns]
            yield pa.record_batch(
                columns, names=[*passthrough_names, *arrow_schema.names]
            )

    return map_batches(
        df, append_columns, StructType(passthrough_fields + output_schema.fields)
    )


def sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.Array]], np.ndarray], length: int
) -> np.ndarray:
    """Apply ``func`` to each partition's ``text`` chunks and sum the resulting vectors of size ``length``."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = func(chunk["text"] for chunk in slice_text_batches(batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    partial_sums_df = map_batches(
        df.select("text"), emit_nonzero_entries, "place long, value double"
    )
    sums = partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(length)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total

"""Per-group centroids (mean vectors).

Exploding vectors into components would multiply the row count by the vector dimension. Instead, whole vectors are
averaged with NumPy, once map-side and again after the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit, size

from pressgauge.functions.vectors import build_list_array, build_sparse_vectors

# The batch size bounds a task's memory use on wide, dense vectors.
VECTORS_PER_BATCH = 2048

# Takes a batch and each row's ascending group index, and returns the non-key columns with one row per group.
Combiner = Callable[[pa.RecordBatch, np.ndarray], Sequence[pa.Array | np.ndarray]]


def average_packed_embeddings(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return each group's ``vectors`` count and mean packed ``embedding``, both weighted by ``weight``.

    Null embeddings are skipped.
    """
    count = lit(weight).cast("long").alias("vectors")
    vectors_df = rows.filter("embedding IS NOT NULL").select(*keys, count, "embedding")
    return _reduce_groups(vectors_df, keys, _combine_packed)


def average_array_embeddings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's mean ``embedding`` as ``centroid``, and the number of vectors per dimension as ``counts``."""
    counts = array_repeat(lit(1).cast("long"), size("embedding")).alias("counts")
    vectors_df = rows.select(
        *keys, counts, col("embedding").cast("array<double>").alias("centroid")
    )
    return _reduce_groups(vectors_df, keys, _combine_arrays)


def _reduce_groups(
    rows: DataFrame, keys: Sequence[str], combine: Combiner
) -> DataFrame:
    """Reduce each group to one row, applying ``combine`` before and after the shuffle. Keys must not be null."""

    def combine_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry the last group over, because it may continue in the next batch.
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, batch.num_rows, VECTORS_PER_BATCH):
                chunk = pa.concat_batches(
                    [*carryover, batch.slice(offset, VECTORS_PER_BATCH)]
                )
                is_start = _is_group_start(chunk, keys)
                columns = [
                    *chunk.select(keys).filter(is_start).columns,
                    *combine(chunk, np.cumsum(is_start) - 1),
                ]
                combined = pa.record_batch(columns, schema=chunk.schema)
                carryover = [combined[-1:]]
                yield combined[:-1]
        yield from carryover

    partials_df = rows.sortWithinPartitions(*keys).mapInArrow(
        combine_sorted_groups, rows.schema
    )
    return (
        partials_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(combine_sorted_groups, rows.schema)
    )


def _is_group_start(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate([[True], np.any(key_changes, axis=0)])


def _combine_packed(
    rows: pa.RecordBatch, group: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    weights = rows["vectors"].to_numpy()
    counts = np.bincount(group, weights).astype(np.int64)
    widths, indices, values = rows["embedding"].flatten()
    width = pc.max(widths).as_py()
    row_indices = pc.list_parent_indices(indices).to_numpy()

    flat_indices, inverse = np.unique(
        group[row_indices] * width + indices.flatten().to_numpy(), return_inverse=True
    )
    sums = np.bincount(inverse, values.flatten().to_numpy() * weights[row_indices])
    groups, mean_indices = np.divmod(flat_indices[sums != 0], width)
    return counts, build_sparse_vectors(
        width,
        np.bincount(groups, minlength=len(counts)),
        mean_indices,
        sums[sums != 0] / counts[groups],
    )


def _combine_arrays(
    rows: pa.RecordBatch, group: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    sizes = rows["centroid"].value_lengths().to_numpy()
    widths = np.zeros(group[-1] + 1, np.int64)
    np.maximum.at(widths, group, sizes)
    # The vectors are flattened, so shift each component from its vector's offset to its group's offset.
    shifts = (np.cumsum(widths) - widths)[group] - (np.cumsum(sizes) - sizes)
    output_indices = np.arange(sizes.sum()) + np.repeat(shifts, sizes)

    weights = rows["counts"].flatten().to_numpy()
    counts = np.bincount(output_indices, weights).astype(np.int64)
    sums = np.bincount(output_indices, rows["centroid"].flatten().to_numpy() * weights)
    return build_list_array(counts, widths), build_list_array(sums / counts, widths)

"""Training data cached on the executors as NumPy matrices, for iterative algorithms."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

from pressgauge.columns import PAIR_BAR_KEY
from pressgauge.models.arrays import to_matrix
from pressgauge.sources.sizing import cores

# Approximate maximum number of matrix cells per shard, so the shard count scales with the data.
CELLS_PER_SHARD = 4_000_000
# Smaller tables are still split into up to SPREAD_SHARDS shards of at least SPREAD_ROWS rows.
SPREAD_SHARDS, SPREAD_ROWS = 8, 1_500
# Maximum number of partial results sent to any one task or to the driver. A single shard's result can be as large as
# the weights of fifteen networks.
FAN_IN = 16


def compute_shard_count(
    rows: int, width: int, min_rows_per_shard: int = SPREAD_ROWS
) -> int:
    """Return the shard count for a table. It depends only on the data, so models are reproducible on any cluster."""
    return max(
        2,
        min(SPREAD_SHARDS, rows // min_rows_per_shard),
        math.ceil(rows * width / CELLS_PER_SHARD),
    )


def repartition_deterministically(
    rows: DataFrame, num_shards: int, identity: Sequence[str] = PAIR_BAR_KEY
) -> DataFrame:
    """Hash-partition and sort rows by the ``identity`` columns, so their order is stable across task retries."""
    return rows.repartition(num_shards, *identity).sortWithinPartitions(*identity)


@dataclass(frozen=True)
class Shards:
    """A cached DataFrame with one serialized matrix per row and up to ``per_task`` rows per partition."""

    packed: DataFrame
    count: int
    rows: int
    dtype: type
    per_task: int = 1

    def sum(
        self,
        func: Callable[[int, np.ndarray], Sequence[np.ndarray]],
        fan_in: int = FAN_IN,
    ) -> list[np.ndarray]:
        """Call ``func(shard_id, matrix)`` on every shard and sum the returned arrays by position."""

        def apply_per_shard(
            shard_ids: Sequence[int], matrices: Sequence[np.ndarray]
        ) -> Iterable[Sequence[np.ndarray]]:
            return zip(*map(func, shard_ids, matrices), strict=True)

        return self.sum_together(apply_per_shard, fan_in)

    def sum_together(
        self,
        func: Callable[
            [Sequence[int], Sequence[np.ndarray]], Iterable[Sequence[np.ndarray]]
        ],
        fan_in: int = FAN_IN,
    ) -> list[np.ndarray]:
        """Batched :meth:`sum`: ``func`` takes all shards of a task and returns, per position, one array per shard."""
        dtype = self.dtype
        per_task = self.per_task
        schema = "shard int, position int, numbers binary"

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unpacked = (
                (
                    shard.as_py(),
                    np.frombuffer(cells.as_buffer(), dtype).reshape(
                        row_count.as_py(), -1
                    ),
                )
                for batch in batches
                for shard, row_count, cells in zip(*batch.columns, strict=True)
            )
            while matrices := dict(islice(unpacked, per_task)):
                for position, by_shard in enumerate(
                    func(list(matrices), list(matrices.values()))
                ):
                    for shard, values in zip(matrices, by_shard, strict=True):
                        yield _to_record_batch(
                            ("shard", "position", "numbers"),
                            shard,
                            position,
                            values.astype(float),
                        )

        def sum_partials(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            values = sum(
                np.frombuffer(partial.as_buffer())
                for partial in group.sort_by("shard")["numbers"]
            )
            return pa.table(
                _to_record_batch(
                    ("shard", "position", "numbers"),
                    key[0].as_py(),
                    key[1].as_py(),
                    values,
                )
            )

        partials_df = self.packed.mapInArrow(compute_partials, schema)
        num_partials = self.count
        while num_partials > fan_in:
            grouped = partials_df.withColumn(
                "group", floor(col("shard") / fan_in)
            ).groupBy("group", "position")
            partials_df = grouped.applyInArrow(sum_partials, schema)
            num_partials = math.ceil(num_partials / fan_in)

        totals: dict[int, np.ndarray] = {}
        for _, position, values in sorted(
            partials_df.collect(), key=lambda row: (row["position"], row["shard"])
        ):
            totals[position] = totals.get(position, 0.0) + np.frombuffer(values)
        return list(totals.values())

    def map(self, func: Callable[[np.ndarray], object], max_partitions: int) -> RDD:
        """Return an RDD of ``(shard_id, func(matrix))``, spread evenly over at most ``max_partitions`` partitions."""
        dtype = self.dtype
        matrices = self.packed.rdd.map(
            lambda row: (
                row.shard,
                np.frombuffer(row.cells, dtype).reshape(row.rows, -1),
            )
        )
        return matrices.mapValues(func).partitionBy(min(max_partitions, self.count))


class _CacheRefCounter:
    """Reference-counts cached DataFrames. Equivalent plans share one cache, so only its last user may unpersist it."""

    def __init__(self) -> None:
        self._lock, self._in_use = threading.Lock(), []

    def __reduce__(self) -> tuple:
        """Pickle as an empty counter: the library is serialized by value to the executors, which hold no references."""
        return type(self), ()

    @contextmanager
    def holding(self, rows: DataFrame) -> Iterator[DataFrame]:
        with self._lock:
            self._in_use.append(rows.persist())
        try:
            yield rows
        finally:
            with self._lock:
                self._in_use.remove(rows)
                if not any(map(rows.sameSemantics, self._in_use)):
                    rows.unpersist()


_CACHE_REFS = _CacheRefCounter()


@contextmanager
def cache_as_shards(
    rows: DataFrame,
    columns: Sequence[str],
    identity: Sequence[str] = PAIR_BAR_KEY,
    dtype: type = np.float64,
    width: int | None = None,
    per_task: int = 1,
) -> Iterator[Shards]:
    """Cache ``columns`` as shards for the duration of the context. ``width`` is required if any column is an array.

    Lineage is preserved, so shards on a lost executor are recomputed from ``rows``. Concurrent fits on the same rows
    share one shuffle and one cache. When there are more shards than cores, each task processes up to ``per_task``
    shards. This does not affect how rows are assigned to shards.
    """
    row_count = rows.count()
    num_shards = compute_shard_count(row_count, width or len(columns))
    num_cores = cores(rows.sparkSession)
    num_tasks = min(
        num_shards, num_cores * math.ceil(num_shards / (num_cores * per_task))
    )

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            shard_ids, offsets = np.unique(
                batch["_shard"].to_numpy(), return_index=True
            )
            yield from zip(
                shard_ids.tolist(),
                np.split(to_matrix(batch, columns).astype(dtype), offsets[1:]),
            )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in groupby(split_by_shard(batches), itemgetter(0)):
            matrix = np.concatenate([chunk for _, chunk in chunks])
            yield _to_record_batch(
                ("shard", "rows", "cells"), shard_id, len(matrix), matrix
            )

    shard_col = pmod(F.hash(*identity), lit(num_shards))
    partitioned_df = rows.repartitionById(num_tasks, shard_col % num_tasks).withColumn(
        "_shard", shard_col
    )
    sorted_df = partitioned_df.sortWithinPartitions("_shard", *identity).select(
        "_shard", *columns
    )
    with _CACHE_REFS.holding(
        sorted_df.mapInArrow(pack_shards, "shard int, rows int, cells binary")
    ) as packed_df:
        yield Shards(packed_df, num_shards, row_count, dtype, per_task)


def _to_record_batch(
    names: Sequence[str], first: int, second: int, values: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.array([first], pa.int32()),
        pa.array([second], pa.int32()),
        pa.array([values.tobytes()]),
    ]
    return pa.record_batch(columns, names=list(names))

"""Exact inner products of every anchor with every row, computed tile by tile.

Anchors and rows are each hash-partitioned into blocks by id, and a tile pairs one block of each. Neither side is
broadcast, and neither frequent labels nor duplicate vectors skew the tile sizes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from pressgauge.llm import ragged
from pressgauge.session import MAX_PARTITIONS

# Number of scores a task holds in memory at a time.
SCORE_BATCH_SIZE = 1 << 21
PAIR_SCHEMA = "anchor_id long, score long, id long"


@dataclass(frozen=True)
class AnchorScores:
    """The scores of one ``anchor`` against the rows of a tile, sorted by their ``ids``."""

    anchor: dict
    ids: np.ndarray
    scores: np.ndarray
    same_label: np.ndarray

    def best_first(self, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the rows selected by ``mask``, sorted by descending score, then ascending id."""
        indices = np.flatnonzero(mask)
        return indices[np.argsort(-self.scores[indices], kind="stable")]


@dataclass(frozen=True)
class Tiling:
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(
        cls, anchor_cells: int, row_cells: int, block_cells: int, min_tiles: int
    ) -> "Tiling":
        anchor_blocks = max(1, math.ceil(anchor_cells / block_cells))
        return cls(
            anchor_blocks,
            max(
                math.ceil(min_tiles / anchor_blocks), math.ceil(row_cells / block_cells)
            ),
        )

    def pairs(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        selector: Callable[[AnchorScores], np.ndarray],
    ) -> DataFrame:
        """Return ``anchor_id``, ``score`` and ``id`` for the row indices that ``selector`` returns in each tile.

        Both inputs have ``id``, ``label`` and an integer ``vector``. Extra anchor columns are passed to ``selector``.
        """

        def score_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            results = [np.empty((3, 0), np.int64)]
            for scored in (
                _score_anchors(anchors, rows.sort_by("id"))
                if len(anchors) and len(rows)
                else ()
            ):
                indices = selector(scored)
                results.append(
                    [
                        np.full(len(indices), scored.anchor["id"]),
                        scored.scores[indices],
                        scored.ids[indices],
                    ]
                )
            return pa.table(
                list(np.hstack(results)), names=["anchor_id", "score", "id"]
            )

        def group_by_tile(df: DataFrame, anchor_block: Column, row_block: Column):
            with_blocks = df.withColumn("anchor_block", anchor_block).withColumn(
                "row_block", row_block
            )
            # A tile's cost scales with its pair count, not its bytes, so Spark must not coalesce small partitions.
            num_partitions = min(
                2 * self.anchor_blocks * self.row_blocks, MAX_PARTITIONS
            )
            return with_blocks.repartition(
                num_partitions, "anchor_block", "row_block"
            ).groupBy("anchor_block", "row_block")

        grouped_anchors = group_by_tile(
            anchors,
            _hash_block_id(self.anchor_blocks),
            _explode_block_ids(self.row_blocks),
        )
        grouped_rows = group_by_tile(
            rows,
            _explode_block_ids(self.anchor_blocks),
            _hash_block_id(self.row_blocks),
        )
        return grouped_anchors.cogroup(grouped_rows).applyInArrow(
            score_tile, PAIR_SCHEMA
        )


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _score_anchors(anchors: pa.Table, rows: pa.Table) -> Iterator[AnchorScores]:
    def concat_column(name: str) -> pa.Array:
        return pa.concat_arrays([*anchors[name].chunks, *rows[name].chunks])

    anchor_labels, row_labels = np.split(
        concat_column("label").dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    ids = rows["id"].to_numpy()
    anchor_records = anchors.drop_columns("vector").to_pylist()
    for anchor, scores, label in zip(
        anchor_records,
        inner_products(concat_column("vector"), len(anchors)),
        anchor_labels,
    ):
        yield AnchorScores(anchor, ids, scores, row_labels == label)


def inner_products(vectors: pa.ListArray, num_anchors: int) -> Iterator[np.ndarray]:
    """For each of the first ``num_anchors`` vectors, yield its exact inner products with all non-anchor vectors."""
    (_, first_block), *extra_blocks = _iter_component_blocks(vectors)
    batch_size = max(1, SCORE_BATCH_SIZE // (len(vectors) - num_anchors))
    for batch_start in range(0, num_anchors, batch_size):
        batch_end = min(batch_start + batch_size, num_anchors)
        scores = (
            first_block[batch_start:batch_end] @ first_block[num_anchors:].T
        ).astype(np.int64)
        for indices, matrix in extra_blocks:
            start, stop, rows_start = np.searchsorted(
                indices, [batch_start, batch_end, num_anchors]
            )
            cells = np.ix_(
                indices[start:stop] - batch_start, indices[rows_start:] - num_anchors
            )
            scores[cells] += (matrix[start:stop] @ matrix[rows_start:].T).astype(
                np.int64
            )
        yield from scores


def _iter_component_blocks(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each range of components, yield the indices of the vectors that extend into it and their zero-padded matrix.

    The first range spans the mean length and includes all vectors, and each later one doubles the length covered.
    Padding therefore at most triples a tile's size, even if one vector is far longer than the others.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    # Multiplication is much faster in float64, so use it whenever it can represent every sum exactly.
    dtype = (
        np.float64
        if ragged.sums(np.square(values, dtype=np.float64), lengths).max() < 2**52
        else np.int64
    )
    offsets = ragged.offsets_from_lengths(lengths)
    indices = np.arange(len(vectors))
    start, stop = 0, math.ceil(lengths.mean())
    while len(indices):
        widths = np.minimum(lengths[indices], stop) - start
        matrix = np.zeros((len(indices), widths.max()), dtype)
        matrix[np.arange(widths.max()) < widths[:, None]] = values[
            ragged.concat_ranges(offsets[indices] + start, widths)
        ]
        yield indices, matrix
        indices = np.flatnonzero(lengths > stop)
        start = stop
        stop = 2 * stop

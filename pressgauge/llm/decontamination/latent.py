"""Latent semantic analysis of TF-IDF passages using randomised SVD (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pressgauge.llm import ragged
from pressgauge.llm.batches import Batches, map_batches
from pressgauge.llm.decontamination.passages import BLANK, count_prior_occurrences
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import cores

OVERSAMPLING, POWER_ITERATIONS = 8, 1
NUM_COMMON_TERMS = 4096
# Each task's partial matrix product takes megabytes, so the products are summed on the executors in row blocks.
PASSAGES_PER_TASK, SLAB_ROWS = 20_000, 256
# Number of passages projected at a time, chosen so that their term vectors fit in the CPU cache.
CHUNK_SIZE = 64
# From this many passages on, precomputing the term Gram matrix is cheaper than rescanning them for every product.
# Above the term limit, the matrix would not fit in a task's memory. Both strategies give the same products.
MIN_PAIRED_PASSAGES = 100_000
MAX_PAIRED_TERMS = 8192
# Each task shuffles a full partial Gram matrix, so use one task per this many passages and at most one per core.
PAIRING_TASK_PASSAGES = 500_000
MATRIX_BLOCK_SCHEMA = "first long, slab binary"

# Converts record batches into matrices of sorted term buckets, one row per passage.
PassageSplitter = Callable[[Batches], Iterator[np.ndarray]]


def compute_idf(doc_freqs: np.ndarray, num_passages: int) -> np.ndarray:
    """Compute each bucket's IDF from the number of passages containing it. The ``BLANK`` padding bucket gets 0."""
    return np.append(np.log1p((num_passages + 1) / (doc_freqs + 1)), 0).astype(
        np.float32
    )


def normalized_tfidf_weights(buckets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return a weight per term occurrence, scaled so that each passage's TF-IDF vector has unit L2 norm."""
    weights = idf[buckets]
    # The first n odd numbers sum to n squared, which gives each term's squared count.
    squared_norms = np.einsum(
        "ij,ij->i",
        weights**2,
        (2 * count_prior_occurrences(buckets) + 1).astype(np.float32),
    )
    return weights / np.sqrt(squared_norms)[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """Orthonormal ``axes`` with one row per indexed bucket. ``rows`` maps all other buckets to the all-zero row 0."""

    idf: np.ndarray
    rows: np.ndarray
    axes: np.ndarray

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Project unit-norm TF-IDF passages onto the axes. Components outside the space are lost, reducing the norm."""
        weights = normalized_tfidf_weights(buckets, self.idf)[:, None]
        rows = self.rows[buckets]
        coordinates = np.empty((len(buckets), 1, self.axes.shape[1]), np.float32)
        for start in range(0, len(buckets), CHUNK_SIZE):
            chunk = slice(start, start + CHUNK_SIZE)
            np.matmul(
                weights[chunk],
                self.axes.take(rows[chunk], axis=0),
                out=coordinates[chunk],
            )
        return coordinates[:, 0]

    def gram_product(self, buckets: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ axes``, where ``A`` is the TF-IDF matrix of the given passages."""
        weights = normalized_tfidf_weights(buckets, self.idf)
        rows = self.rows[buckets].ravel()
        columns = (
            (weights * component[:, None]).ravel()
            for component in self.project(buckets).T
        )
        product = np.column_stack(
            [np.bincount(rows, column, len(self.axes)) for column in columns]
        )
        product[0] = 0
        return product


def iter_stored_passages(batches: Batches) -> Iterator[np.ndarray]:
    """Yield passage matrices from a table that stores one passage per row in its ``buckets`` column."""
    return (
        batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
        for batch in batches
    )


def fit_latent_space(
    corpus: DataFrame,
    queries: np.ndarray,
    idf: np.ndarray,
    rank: int,
    seed: int,
    cut: PassageSplitter = iter_stored_passages,
    num_passages: int | None = None,
) -> LatentSpace:
    """Compute the top right singular vectors of all ``corpus`` passages stacked with the query passages.

    Both sets get equal total weight, so the space preserves what distinguishes the queries. It covers the query terms
    and the ``NUM_COMMON_TERMS`` most frequent terms. ``num_passages`` is the number of passages that ``cut`` produces,
    and defaults to one per row.
    """
    indexed_buckets = np.setdiff1d(
        np.union1d(queries, np.argsort(idf[:BLANK], kind="stable")[:NUM_COMMON_TERMS]),
        [BLANK],
    )
    rows = np.zeros(len(idf), np.int32)
    rows[indexed_buckets] = 1 + np.arange(len(indexed_buckets))
    random_matrix = np.random.default_rng(seed).standard_normal(
        (len(indexed_buckets), rank + OVERSAMPLING), np.float32
    )
    space = LatentSpace(idf, rows, _prepend_zero_row(random_matrix))

    num_passages = corpus.count() if num_passages is None else num_passages
    if (
        precompute_gram := num_passages >= MIN_PAIRED_PASSAGES
        and len(indexed_buckets) <= MAX_PAIRED_TERMS
    ):
        num_tasks = min(
            1 + num_passages // PAIRING_TASK_PASSAGES, cores(corpus.sparkSession)
        )
        corpus = _term_pairs(space, corpus.coalesce(num_tasks), cut)
    else:
        corpus = corpus.coalesce(1 + num_passages // PASSAGES_PER_TASK)

    def compute_gram_product(space: LatentSpace) -> np.ndarray:
        def multiply_partition(batches: Batches) -> Batches:
            partials = (
                _multiply_gram_blocks(space.axes, batches)
                if precompute_gram
                else map(space.gram_product, cut(batches))
            )
            total = sum(partials, np.zeros(space.axes.shape))
            return (
                _serialize_matrix_block(
                    first_row, total[first_row : first_row + SLAB_ROWS]
                )
                for first_row in range(0, len(total), SLAB_ROWS)
            )

        result = space.gram_product(queries).astype(np.float32) / max(len(queries), 1)
        for first_row, block in _sum_matrix_blocks(
            corpus, multiply_partition
        ).collect():
            corpus_product = np.frombuffer(block, np.float32).reshape(
                -1, result.shape[1]
            )
            result[first_row : first_row + SLAB_ROWS] += corpus_product / max(
                num_passages, 1
            )
        return result

    for _ in range(1 + POWER_ITERATIONS):
        space = replace(
            space,
            axes=_prepend_zero_row(np.linalg.qr(compute_gram_product(space)[1:]).Q),
        )
    rotation = np.linalg.eigh(space.axes.T @ compute_gram_product(space)).eigenvectors
    return replace(space, axes=space.axes @ rotation[:, ::-1][:, :rank])


def _term_pairs(
    space: LatentSpace, corpus: DataFrame, cut: PassageSplitter
) -> DataFrame:
    """Materialize the upper triangle ``U`` with ``U + U.T = A.T @ A``, in row blocks that start at the diagonal."""
    idf = space.idf
    rows = space.rows
    size = len(space.axes)
    first_columns = np.arange(size) // SLAB_ROWS * SLAB_ROWS
    row_offsets = ragged.offsets_from_lengths(size - first_columns)

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros(row_offsets[-1])
        for buckets in cut(batches):
            terms, weights = _aggregate_term_weights(
                rows[buckets], normalized_tfidf_weights(buckets, idf)
            )
            starts = (row_offsets[:-1] - first_columns)[terms]
            for i, num_nonzero in enumerate(np.count_nonzero(terms, axis=1)):
                products = weights[: i + 1, :num_nonzero] * weights[i, :num_nonzero]
                products[i] /= 2
                np.add.at(
                    gram,
                    (starts[: i + 1, :num_nonzero] + terms[i, :num_nonzero]).ravel(),
                    products.ravel(),
                )
        for first_row in range(0, size, SLAB_ROWS):
            yield _serialize_matrix_block(
                first_row,
                gram[
                    row_offsets[first_row] : row_offsets[
                        min(first_row + SLAB_ROWS, size)
                    ]
                ],
            )

    return materialize(_sum_matrix_blocks(corpus, compute_partial_gram))


def _aggregate_term_weights(
    rows: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct indexed terms, padded with zeros, and their summed weights.

    Both arrays have one column per passage, ordered by descending number of distinct terms.
    """
    is_last = (np.diff(rows, axis=1, append=np.int32(-1)) != 0) & (rows > 0)
    passage_order = np.argsort(-is_last.sum(axis=1), kind="stable")
    flat_indices = (
        np.argsort(~is_last[passage_order], axis=1, kind="stable")
        + passage_order[:, None] * rows.shape[1]
    )
    cumulative_weights = weights * (count_prior_occurrences(rows) + 1)
    return (rows * is_last).take(flat_indices.T), cumulative_weights.take(
        flat_indices.T
    )


def _multiply_gram_blocks(axes: np.ndarray, batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        product = np.zeros(axes.shape)
        for first_row, block in zip(
            batch["first"].to_pylist(), batch["slab"], strict=True
        ):
            upper = np.frombuffer(block.as_buffer(), np.float32).reshape(
                -1, len(axes) - first_row
            )
            product[first_row : first_row + SLAB_ROWS] += upper @ axes[first_row:]
            product[first_row:] += upper.T @ axes[first_row : first_row + SLAB_ROWS]
        yield product


def _serialize_matrix_block(first: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"first": [first], "slab": [values.astype(np.float32).tobytes()]}
    )


def _sum_matrix_blocks(
    rows: DataFrame, compute_blocks: Callable[[Batches], Batches]
) -> DataFrame:
    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            total = sum(
                (
                    np.frombuffer(block.as_buffer(), np.float32)
                    for block in batch["slab"]
                ),
                total,
            )
        yield _serialize_matrix_block(batch["first"][0].as_py(), total)

    return (
        map_batches(rows, compute_blocks, MATRIX_BLOCK_SCHEMA)
        .groupBy("first")
        .applyInArrow(sum_blocks, MATRIX_BLOCK_SCHEMA)
    )


def _prepend_zero_row(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((1, 0), (0, 0)))

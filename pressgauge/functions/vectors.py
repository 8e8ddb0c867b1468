"""Column expressions for embedding vectors.

Saved responses from a hosted model are dense arrays. Vectors produced by this library are *sparse*: a struct of the
dimension (``width``), the non-zero indices (``slots``) and their values (``components``). The format is lossless and
makes a hashed summary about 40x smaller to shuffle and store. Use :func:`sparse_to_dense` to get a dense array.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    lit,
    sqrt,
    transform,
    try_element_at,
    when,
    zip_with,
)

SPARSE_VECTOR_TYPE = "struct<width:int,slots:array<int>,components:array<double>>"


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and per-row lengths. Runs on executors."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def build_sparse_vectors(
    width: int,
    lengths: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow array of sparse vectors from flattened indices and values. Runs on executors."""
    fields = {
        "width": pa.array(np.full(len(lengths), width, np.int32)),
        "slots": build_list_array(indices.astype(np.int32), lengths),
        "components": build_list_array(values.astype(float), lengths),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=null_mask
    )


def sparse_to_dense(sparse: Column) -> Column:
    """Convert a sparse vector to a dense ``array<double>``."""
    indices = sparse["slots"]
    segments = transform(
        sparse["components"],
        lambda value, i: array_append(
            array_repeat(
                lit(0.0), indices[i] - coalesce(get(indices, i - 1), lit(-1)) - 1
            ),
            value,
        ),
    )
    trailing_zeros = (
        sparse["width"] - coalesce(try_element_at(indices, lit(-1)), lit(-1)) - 1
    )
    return concat(flatten(segments), array_repeat(lit(0.0), trailing_zeros))


def count_nonzero(sparse: Column) -> Column:
    """Count the non-zero values in a sparse vector."""
    return array_size(sparse["slots"])


def sparse_checksum(sparse: Column) -> Column:
    """Compute a sparse vector's checksum for reports: the sum of ``(index + 1) * value``."""
    return _array_sum(
        zip_with(
            sparse["slots"],
            sparse["components"],
            lambda index, value: (index + 1) * value,
        )
    )


def dense_checksum(vector: Column) -> Column:
    """Compute the same checksum as :func:`sparse_checksum` for a dense vector."""
    return _array_sum(
        transform(vector, lambda value, index: (index + 1) * value.cast("double"))
    )


def length(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of an array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two dense vectors, treating missing elements as 0."""
    return _array_sum(zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0))))


def sparse_dot(sparse: Column, dense: Column) -> Column:
    """Compute the dot product of a sparse vector and a dense vector of the same dimension."""
    return _array_sum(
        zip_with(
            sparse["slots"],
            sparse["components"],
            lambda index, value: value * dense[index],
        )
    )


def embedding_status(vector: Column, width: Column) -> Column:
    """Classify a saved embedding as ``skipped`` (null), ``failed`` (all zeros), ``ok`` (valid) or ``malformed``."""
    size = array_size(vector)
    all_zero = forall(vector, lambda x: x.eqNullSafe(0))
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        when(vector.isNull(), "skipped")
        .when(size == 0, "malformed")
        .when(all_zero, "failed")
        .when((size == width) & all_finite, "ok")
        .otherwise("malformed")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)

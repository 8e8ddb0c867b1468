"""Batch-wise conversion between DataFrames and NumPy arrays."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Model = TypeVar("Model")


def to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a matrix. Array columns must be fixed-length and expand to one column per element."""
    arrays = [
        batch[name].flatten() if pa.types.is_list(batch[name].type) else batch[name]
        for name in columns
    ]
    return np.hstack(
        [
            arr.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for arr in arrays
        ],
        dtype=float,
    )


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to a list column."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus those in ``output_ddl``, computed from each batch's ``input_cols`` matrix."""
    schema = StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(output_ddl).fields
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            computed = map(to_column, compute_fn(to_matrix(batch, input_cols)))
            yield pa.record_batch(
                [*(batch[name] for name in keep), *computed], names=schema.names
            )

    return df.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        transform_batches, schema
    )


def apply_models(
    df: DataFrame,
    models: Mapping[str, Model],
    input_cols: Sequence[str],
    compute_fn: Callable[[Model, np.ndarray], np.ndarray],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per input row and ``model``, with the output of ``compute_fn`` in the ``values`` array column.

    All models run in a single pass, so the rows are serialized to Python only once.
    """
    columns = [f"_model_{index}" for index in range(len(models))]

    def compute_all(matrix: np.ndarray) -> list[np.ndarray]:
        return [
            compute_fn(model, matrix).reshape(len(matrix), -1)
            for model in models.values()
        ]

    if models:
        df = with_computed_columns(
            df,
            input_cols,
            ", ".join(f"{name} array<double>" for name in columns),
            compute_all,
            keep,
        )
    results = (
        F.struct(lit(name), col(column).alias("values"))
        for name, column in zip(models, columns)
    )
    return df.select(
        *keep,
        inline(
            array(*results).cast("array<struct<model:string,values:array<double>>>")
        ),
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """A few rows of parameters or history as a DataFrame with one partition."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)


def explode_attributions(features: Sequence[str], attributions: Column) -> Column:
    """Return a generator column that emits one (``feature``, ``feature_value``, ``attribution``) row per feature."""
    entries = arrays_zip(lit(list(features)), array(*features), attributions)
    return inline(entries).alias("feature", "feature_value", "attribution")

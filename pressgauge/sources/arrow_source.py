"""A Spark data source for Arrow datasets that supports warehouse-style filter pushdown without a server.

It also reads Feather and Arrow IPC files, for which Spark has no built-in reader. Options:

- ``uri``: a file or directory accessible to Arrow from every executor;
- ``format``: ``parquet`` (the default), ``feather``, ``ipc`` or ``orc``.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 8192
COMPARISON_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
}


class ArrowSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrow"

    def schema(self) -> StructType:
        return from_arrow_schema(self._dataset().schema, prefer_timestamp_ntz=True)

    def reader(self, schema: StructType) -> "ArrowReader":
        return ArrowReader(self._dataset(), to_arrow_schema(schema))

    def _dataset(self) -> ds.Dataset:
        return ds.dataset(
            self.options["uri"], format=self.options.get("format", "parquet")
        )


class ArrowReader(api.DataSourceReader):
    """Reads one partition per Parquet row group or non-Parquet file, pruning row groups by their statistics."""

    def __init__(self, dataset: ds.Dataset, schema: pa.Schema):
        self._dataset, self._schema = dataset, schema
        self._conditions = [pc.scalar(True)]

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down the filters that have identical semantics in Arrow, and return the rest for Spark to evaluate."""
        conditions = [
            _to_arrow_filter(spark_filter, self._dataset.schema)
            for spark_filter in filters
        ]
        self._conditions += [
            condition for condition in conditions if condition is not None
        ]
        return [
            spark_filter
            for spark_filter, condition in zip(filters, conditions, strict=True)
            if condition is None
        ]

    def partitions(self) -> list[api.InputPartition]:
        splits = []
        for fragment in self._dataset.get_fragments():
            is_splittable = isinstance(fragment, ds.ParquetFileFragment)
            splits += (
                fragment.split_by_row_group(self._wanted(), self._dataset.schema)
                if is_splittable
                else [fragment]
            )
        return [api.InputPartition(split) for split in splits]

    def read(self, partition: api.InputPartition | None) -> Iterator[pa.RecordBatch]:
        # If there are no partitions, Spark still runs one task with partition=None.
        if partition is not None:
            scan_options = {
                "columns": self._schema.names,
                "filter": self._wanted(),
                "batch_size": BATCH_ROWS,
            }
            for batch in partition.value.to_batches(
                self._dataset.schema, use_threads=False, **scan_options
            ):
                if len(batch):
                    yield batch.cast(self._schema)

    def _wanted(self) -> pc.Expression:
        return reduce(operator.and_, self._conditions)


def _to_arrow_filter(
    spark_filter: api.Filter, schema: pa.Schema
) -> pc.Expression | None:
    """Convert a Spark filter to an Arrow expression with the same null semantics, or return None if unsupported."""
    if isinstance(spark_filter, api.Not):
        child_expr = _to_arrow_filter(spark_filter.child, schema)
        return None if child_expr is None else ~child_expr
    name, *nested_path = spark_filter.attribute
    column = pc.field(name)
    dtype = schema.field(name).type
    if nested_path:
        return None
    if isinstance(spark_filter, api.IsNull | api.IsNotNull):
        return (
            column.is_null()
            if isinstance(spark_filter, api.IsNull)
            else column.is_valid()
        )
    # Spark orders NaN above all numbers while Arrow treats it as unordered, so float comparisons are not pushed down.
    if not (
        pa.types.is_integer(dtype)
        or dtype in (pa.string(), pa.large_string(), pa.date32(), pa.timestamp("us"))
    ):
        return None
    if type(spark_filter) in COMPARISON_OPERATORS:
        return COMPARISON_OPERATORS[type(spark_filter)](
            column, pa.scalar(spark_filter.value, dtype)
        )
    if isinstance(spark_filter, api.EqualNullSafe) and spark_filter.value is not None:
        return column.is_valid() & (column == pa.scalar(spark_filter.value, dtype))
    if isinstance(spark_filter, api.In) and None not in spark_filter.value:
        return column.isin(pa.array(spark_filter.value, dtype)) | (
            column.is_null() & pa.scalar(None, pa.bool_())
        )
    return None

"""A table partitioned by delivery, with schema evolution across deliveries."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pressgauge.functions.numbers import finite_or_null
from pressgauge.sources.evolution import (
    ColumnDefaults,
    SchemaError,
    conform_to_schema,
    with_defaults,
)
from pressgauge.sources.files import Folder
from pressgauge.sources.schemas import SCHEMAS
from pressgauge.sources.tables import WRITE_ID_COLUMN, Table, quote_identifier

DELIVERY_COLUMN = "delivery_no"


class DeliveryPartitionedTable:
    """Stores a declared ``table`` with one partition per delivery and the union of all deliveries' columns.

    Adding a column never rewrites existing files, and defaults are applied on read. Load order therefore does not
    matter, and defaults can be changed later.
    """

    def __init__(self, folder: Folder, table: str, optional: ColumnDefaults):
        self._stored = Table(folder)
        self._table, self._optional = table, optional

    def load(self, delivery_no: int, df: DataFrame) -> None:
        """Write a delivery, overwriting any earlier one with the same number. NaN and infinite values become null.

        Raises :class:`SchemaError`, leaving the table unchanged, if a required column is missing or a type is
        incompatible.
        """
        try:
            df = conform_to_schema(df, self._table, self._optional)
            self._check_new_columns(df)
            finite_columns = {
                name: finite_or_null(col(quote_identifier(name)))
                for name, dtype in df.dtypes
                if dtype in ("float", "double")
            }
            df = df.withColumns(
                {**finite_columns, DELIVERY_COLUMN: lit(delivery_no).cast("int")}
            )
            self._stored.replace_partitions(
                self._widened(df), [DELIVERY_COLUMN], [delivery_no]
            )
        except PySparkException as error:
            if "CAST_" not in (error.getCondition() or ""):
                raise
            raise SchemaError(
                f"{self._table} has values of the wrong kind: {str(error).splitlines()[0]}"
            ) from error

    def read(self) -> DataFrame:
        """Read ``delivery_no``, the declared columns, then any extra columns sorted by name.

        The result is empty if no delivery has been loaded.
        """
        df = (
            self._stored.read()
            if self._stored.exists()
            else self._stored.spark.range(0).drop("id")
        )
        return self._widened(with_defaults(self._widened(df), self._optional))

    def _check_new_columns(self, df: DataFrame) -> None:
        stored_types = {
            field.name: field.dataType.simpleString() for field in self._stored.schema
        }
        for name, dtype in df.dtypes:
            if name in (DELIVERY_COLUMN, WRITE_ID_COLUMN):
                raise SchemaError(
                    f"{self._table} has a column named {name}, which the stored table needs for itself"
                )
            if stored_types.get(name, dtype) != dtype:
                raise SchemaError(
                    f"{self._table} has the column {name} as {dtype}, but it is stored as {stored_types[name]}"
                )

    def _widened(self, df: DataFrame) -> DataFrame:
        leading_columns = {DELIVERY_COLUMN: "int", **SCHEMAS[self._table]}
        column_types = {
            **leading_columns,
            **{field.name: field.dataType for field in self._stored.schema},
        }
        df = df.withColumns(
            {
                name: lit(None).cast(column_types[name])
                for name in column_types
                if name not in df.columns
            }
        )
        return df.select(
            *leading_columns,
            *map(quote_identifier, sorted(set(df.columns) - leading_columns.keys())),
        )

"""Schema evolution helpers that conform DataFrames to a declared schema."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from pressgauge.functions.wording import default_if_blank
from pressgauge.sources.schemas import SCHEMAS
from pressgauge.sources.tables import quote_identifier

# Maps each optional column to the default used when it is missing, null or empty. None leaves it null.
ColumnDefaults = Mapping[str, str | int | float | None]


class SchemaError(ValueError):
    """Raised when a table's columns are incompatible with the expected schema."""


class MissingColumnError(SchemaError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Raise :class:`MissingColumnError` listing any required columns that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnError(
            f"{table} lacks the required column(s): {', '.join(missing)}"
        )


def required_columns(table: str, optional: Iterable[str]) -> list[str]:
    return [name for name in SCHEMAS[table] if name not in optional]


def conform_to_schema(
    df: DataFrame, table: str, optional: Iterable[str] = ()
) -> DataFrame:
    """Select the declared columns in schema order, cast to their declared types, followed by any extra columns.

    Column names are matched case-insensitively and lowercased. A missing column is filled with nulls if it is
    ``optional``, and raises an error otherwise.
    """
    require_columns(df, required_columns(table, optional), table)
    names = [name.lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise SchemaError(f"{table} has more than one column named {duplicates[0]}")
    declared_columns = (
        (col(name) if name in names else lit(None)).cast(data_type).alias(name)
        for name, data_type in SCHEMAS[table].items()
    )
    return df.toDF(*names).select(
        *declared_columns,
        *(quote_identifier(name) for name in names if name not in SCHEMAS[table]),
    )


def with_defaults(df: DataFrame, defaults: ColumnDefaults) -> DataFrame:
    """Fill missing columns, nulls and empty strings with their defaults. Zeros and whitespace are preserved."""
    column_types = {field.name: field.dataType for field in df.schema}
    filled_columns = {}
    for name, default in defaults.items():
        if default is None:
            continue
        if name not in column_types:
            filled_columns[name] = lit(default)
        elif column_types[name] == StringType():
            filled_columns[name] = default_if_blank(
                col(quote_identifier(name)), str(default)
            )
        else:
            filled_columns[name] = coalesce(
                quote_identifier(name), lit(default).cast(column_types[name])
            )
    return df.withColumns(filled_columns) if filled_columns else df

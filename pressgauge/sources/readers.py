"""Readers for the input tables: files in any Spark format, stored results, catalog tables or connections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pressgauge.sources.connections import Connection
from pressgauge.sources.evolution import (
    ColumnDefaults,
    conform_to_schema,
    require_columns,
    required_columns,
    with_defaults,
)
from pressgauge.sources.files import Folder, materialize
from pressgauge.sources.landing import LandingTable
from pressgauge.sources.schemas import INGEST_DATE_COLUMN, SCHEMAS, get_schema_ddl
from pressgauge.sources.tables import Table, read_stored_table

CATALOG_PREFIX = "table:"
# Annotations contain quotes and newlines, a quoted empty string is not null, and a reordered header must fail
# rather than silently swap columns.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "enforceSchema": "false",
    },
}

# A path, a catalog table name prefixed with ``table:``, or a connection.
Location = str | Connection


def is_plain_file_path(spark: SparkSession, location: Location) -> bool:
    """Return whether ``location`` is a file path that does not point to a table managed by this library."""
    return _is_path(location) and not Table(Folder(spark, location)).exists()


def get_input_bytes(spark: SparkSession, locations: Sequence[Location]) -> int | None:
    """Return the total input size in bytes, or None if it is unknown because a location is not a path."""
    return (
        sum(Folder(spark, path).size() for path in locations)
        if all(map(_is_path, locations))
        else None
    )


def read_with_merged_schema(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files with schema merging, so the result has the union of their columns."""
    return (
        spark.read.format(file_format)
        .options(mergeSchema=True, **FORMAT_OPTIONS.get(file_format, {}))
        .load(path)
    )


def read_table(
    spark: SparkSession,
    table: str,
    location: Location,
    file_format: str = "parquet",
    optional: ColumnDefaults | None = None,
) -> DataFrame:
    """Read an input table with its declared schema. Data from a connection is fetched once and materialized.

    The ``optional`` columns may be missing from some or all files and are filled with their defaults. A feed
    partitioned by ingestion date keeps its partition column, so lookback filters can prune partitions.
    """
    optional = {
        name: default
        for name, default in (optional or {}).items()
        if name in SCHEMAS[table]
    }
    if isinstance(location, Connection):
        return materialize(location.request(spark, table, [lit(True)], optional))
    if is_plain_file_path(spark, location):
        df = _read_files(spark, table, location, file_format, optional)
    elif location.startswith(CATALOG_PREFIX):
        df = conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), table, optional
        )
    elif (landing_table := LandingTable(Folder(spark, location))).exists():
        df = conform_to_schema(landing_table.landed(), table, optional)
    else:
        df = conform_to_schema(read_stored_table(spark, location), table, optional)
    return with_defaults(
        df.select(*SCHEMAS[table], *{INGEST_DATE_COLUMN} & set(df.columns)), optional
    )


def _is_path(location: Location) -> bool:
    return isinstance(location, str) and not location.startswith(CATALOG_PREFIX)


def _read_files(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str,
    optional: ColumnDefaults,
) -> DataFrame:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"The table {table} was not found at {path}")
    reader = spark.read.format(file_format).options(
        **FORMAT_OPTIONS.get(file_format, {})
    )
    if file_format == "csv" and optional:
        # Spark matches an explicit schema to CSV columns by position, so read without one and conform by name.
        return conform_to_schema(reader.load(path), table, optional)
    # With an explicit schema, a missing column is read as nulls, so validate the files' own schema first.
    # JSON is exempt because its writers omit null fields, so the inferred schema may be incomplete.
    if file_format != "json":
        require_columns(reader.load(path), required_columns(table, optional), table)
    return reader.schema(get_schema_ddl(table)).load(path)

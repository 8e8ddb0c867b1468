"""Jobs that import external data, either from a warehouse or from deliveries with an evolving schema."""

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from pressgauge.functions.times import time_literal
from pressgauge.models.arrays import create_small_df
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.connections import Connection
from pressgauge.sources.deliveries import DeliveryPartitionedTable
from pressgauge.sources.evolution import SchemaError
from pressgauge.sources.files import Folder
from pressgauge.sources.readers import read_with_merged_schema
from pressgauge.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)

# Maps each table a study needs to the ID column and timestamp column used for its daily counts.
STUDY_SOURCES = {
    "news_events": ("globaleventid", "ingested_at"),
    "news_docs": ("gkgrecordid", "ingested_at"),
    "price_bars": ("symbol", "bar_time"),
}
# Event columns that a delivery may omit because no computation depends on them, with their default values.
OPTIONAL_EVENT_COLUMNS = {
    "isrootevent": None,
    "eventbasecode": "unknown",
    "eventrootcode": "unknown",
}


class WarehouseRequestError(RuntimeError):
    """Raised when a table cannot be read from the warehouse."""


def import_study_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Imports the events, annotations and bars a study needs from a warehouse and returns their daily counts.

    The lookback, country and symbol filters are pushed down, so only matching rows are transferred. Each table is read
    through its connection in ``locations``, or from its files with the ``arrow`` connector if it has none. To run a
    study on the imported tables, point its ``locations`` at ``imported/<table>`` in the store.

    The imported tables are replaced only after all three are staged. Otherwise the failures are written to
    ``reports/failed_requests`` and the job raises an error.
    """
    run = JobRun(spark, data_dir, settings)
    staged, failures = {}, {}
    for table in STUDY_SOURCES:
        try:
            source_df = _request(run, table)
            staged[table] = (
                run.table(f"imported/{table}").stage(source_df),
                source_df.schema,
            )
        except (PySparkException, Py4JJavaError, SchemaError) as error:
            failures[table] = error

    # A connector's error message may expose its options, so store only the exception type.
    failure_rows = [
        {"source": table, "error": type(error).__name__}
        for table, error in failures.items()
    ]
    run.report(
        "failed_requests",
        create_small_df(spark, failure_rows, "source string, error string"),
        "requests failed",
    )
    for table, error in failures.items():
        raise WarehouseRequestError(
            f"{table} could not be imported, so the last copies stay in place"
        ) from error
    for table, (folders, schema) in staged.items():
        run.table(f"imported/{table}").commit(
            folders, schema, {"as_of": settings.as_of.isoformat()}
        )
    daily_counts = (
        _compute_daily_counts(run.table(f"imported/{table}").read(), table)
        for table in STUDY_SOURCES
    )
    return reduce(DataFrame.union, daily_counts)


def load_event_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Loads event deliveries into the ``delivered_events`` table with schema evolution, and returns the table.

    ``data_dir`` holds one file or folder per delivery, named by delivery number. Columns are matched by name, ignoring
    case and position, and new columns are added. Added columns are optional, as are ``OPTIONAL_EVENT_COLUMNS`` and the
    ``optional_columns`` setting. A delivery missing any other column is rejected in full and listed in
    ``reports/refused_deliveries``.
    """
    run = JobRun(spark, data_dir, settings)
    input_dir = Folder(spark, str(data_dir))
    optional_columns = {**OPTIONAL_EVENT_COLUMNS, **settings.optional_columns}
    table = DeliveryPartitionedTable(
        run.store / "delivered_events", "news_events", optional_columns
    )
    rejected = []
    entries = ((name.partition(".")[0], name) for name in input_dir.names())
    for delivery_no, name in sorted(
        (int(stem), name) for stem, name in entries if stem.isdecimal()
    ):
        try:
            table.load(
                delivery_no,
                read_with_merged_schema(
                    spark, (input_dir / name).path, settings.file_format
                ),
            )
        except SchemaError as error:
            rejected.append({"delivery_no": delivery_no, "reason": str(error)})
            logger.warning("Delivery %d is refused: %s", delivery_no, error)
    run.write(
        "reports/refused_deliveries",
        create_small_df(spark, rejected, "delivery_no int, reason string"),
    )
    return table.read()


def _request(run: JobRun, table: str) -> DataFrame:
    settings = run.settings
    connection = run.location(table)
    if not isinstance(connection, Connection):
        connection = Connection(
            "arrow",
            {"uri": Folder(run.spark, connection).uri, "format": settings.file_format},
        )
    if table != "price_bars":
        return run.request_news(connection, table, settings.lookback)
    start = time_literal(settings.lookback.start)
    end = time_literal(settings.as_of)
    return run.request_bars(
        connection, (col("bar_time") >= start) & (col("bar_time") < end)
    )


def _compute_daily_counts(rows: DataFrame, table: str) -> DataFrame:
    """Computes daily counts for reconciling an imported table with its source."""
    id_col, time_col = STUDY_SOURCES[table]
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in SCHEMAS[table])
    text_bytes_sql = " + ".join(
        f"nvl(octet_length({name}), 0L)"
        for name, dtype in SCHEMAS[table].items()
        if dtype == "string"
    )
    return rows.groupBy(
        lit(table).alias("source"), col(time_col).cast("date").alias("row_date")
    ).agg(
        count("*").alias("row_count"),
        count_distinct(id_col).alias("id_count"),
        expr(f"sum({null_count_sql}) AS null_count"),
        expr(f"sum({text_bytes_sql}) AS text_bytes"),
    )

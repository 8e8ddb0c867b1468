"""Helpers for reading input tables as streams and processing all available micro-batches."""

import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from pressgauge.plans.run import JobRun
from pressgauge.sources.files import (
    COMPRESSION_OPTIONS,
    Folder,
    materialize,
    scratch_scope,
)
from pressgauge.sources.readers import (
    FORMAT_OPTIONS,
    is_plain_file_path,
    get_input_bytes,
)
from pressgauge.sources.schemas import SCHEMAS, get_schema_ddl
from pressgauge.sources.sizing import (
    TASK_BYTES,
    fingerprint_by_period,
    cores,
    count_files,
    estimate_task_count,
)

# The arrival timestamp column of each table.
ARRIVAL_TIME_COLUMNS = {
    "news_events": "ingested_at",
    "news_docs": "ingested_at",
    "price_bars": "fetched_at",
}
# Minimum number of micro-batches when streaming a stored table.
MIN_BATCHES = 3
# A replay copy is partitioned across all cores unless its files would be smaller than this.
MIN_FILE_BYTES = 1024 * 1024
# Maximum input per core in a micro-batch, measured in tasks. This also bounds the input for any single key.
TASKS_PER_CORE = 8
# By default, the file source ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
# State holds only a few columns per key, so one state partition can handle this much feed data.
FEED_BYTES_PER_PARTITION = 64 * TASK_BYTES
# Keep state on disk rather than on the heap, and upload only the changelog on commit.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_STREAM_START_LOCK = threading.Lock()


def read_feed_stream(run: JobRun, table: str) -> DataFrame:
    """Read an input table as a stream with its declared schema and a bounded micro-batch size.

    A directory of files is read in place, and later runs pick up newly added files. Spark cannot stream a single file
    or any other kind of table, so for those each run first copies the new rows into replay files by arrival time.
    """
    settings = run.settings
    location = run.location(table)
    reader = run.spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    tasks_per_batch = cores(run.spark) * TASKS_PER_CORE

    def limit_files_per_trigger(num_files: int) -> DataStreamReader:
        num_batches = max(
            MIN_BATCHES,
            math.ceil(estimate_task_count(run.source(table)) / tasks_per_batch),
        )
        return reader.option(
            "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
        )

    if settings.live:
        reader = reader.option("maxBytesPerTrigger", tasks_per_batch * TASK_BYTES)
    elif (
        is_plain_file_path(run.spark, location)
        and Folder(run.spark, location).is_folder()
    ):
        reader = limit_files_per_trigger(count_files(run.source(table)))
    else:
        replay_folder = _append_replay_files(run, table)
        return limit_files_per_trigger(len(replay_folder.names())).parquet(
            replay_folder.path
        )
    reader = reader.format(settings.file_format).options(
        **FORMAT_OPTIONS.get(settings.file_format, {})
    )
    return reader.load(location).select(*SCHEMAS[table])


def read_feed_streams(run: JobRun, *tables: str) -> list[DataFrame]:
    """Call :func:`read_feed_stream` for several tables concurrently."""
    return run.side_by_side(
        *(partial(read_feed_stream, run, table) for table in tables)
    )


def process_available_batches(
    run: JobRun,
    checkpoint_name: str,
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``write_batch`` with each available micro-batch and its batch ID.

    After an interruption the last batch is replayed with the same ID, so ``write_batch`` must be idempotent. Any
    scratch data it creates is deleted when it returns.
    """
    write_with_cleanup = scratch_scope(run.spark)(write_batch)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_cleanup)
        .trigger(availableNow=True)
    )
    # The state partition count is permanently fixed at the first start, so derive it from the cluster and feed sizes.
    feed_bytes = (
        get_input_bytes(
            run.spark, [run.location(table) for table in ARRIVAL_TIME_COLUMNS]
        )
        or 0
    )
    num_partitions = max(cores(run.spark), feed_bytes // FEED_BYTES_PER_PARTITION)
    with _temporary_config_defaults(
        run.spark,
        {**STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        query = writer.option(
            "checkpointLocation", f"{run.store.path}/checkpoints/{checkpoint_name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _append_replay_files(run: JobRun, table: str) -> Folder:
    """Append the rows missing from the table's replay copy, in files range-partitioned by arrival time.

    Copied rows are identified by reading the replay files, so the next run completes an interrupted write.
    """
    folder = run.store / f"replays/{table}"
    df = run.source(table).select(*SCHEMAS[table])
    if existing_files := set(folder.names()):
        df = _find_uncopied_rows(
            df,
            run.spark.read.schema(df.schema).parquet(folder.path),
            ARRIVAL_TIME_COLUMNS[table],
        )
        if df.isEmpty():
            return folder
    files_for_parallelism = min(
        estimate_task_count(df, MIN_FILE_BYTES), MIN_BATCHES * cores(run.spark)
    )
    num_files = MIN_BATCHES * max(
        2, math.ceil(max(estimate_task_count(df), files_for_parallelism) / MIN_BATCHES)
    )
    # Break ties by input partition so that a bulk load with a single arrival time is still split across files.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_files, ARRIVAL_TIME_COLUMNS[table], "_origin"
    )
    partitioned_df.drop("_origin").write.options(**COMPRESSION_OPTIONS).mode(
        "append"
    ).parquet(folder.path)
    # The file source orders by modification time. Any order gives the same result, but arrival order minimizes updates.
    new_files = sorted(
        set(folder.names()) - existing_files, key=lambda name: int(name.split("-")[1])
    )
    base_mtime_seconds = int(time.time()) - len(new_files)
    for index, name in enumerate(new_files):
        folder.set_modified(name, (base_mtime_seconds + index) * 1000)
    return folder


def _find_uncopied_rows(
    source_df: DataFrame, copied_df: DataFrame, arrival_column: str
) -> DataFrame:
    """Return the source rows missing from the copy, preserving duplicates. Only days that differ are shuffled.

    A stream cannot retract a processed row, so a copied row that was since deleted or modified raises ``ValueError``.
    """
    arrival_date = col(arrival_column).cast("date")
    copied_fingerprints = fingerprint_by_period(copied_df, arrival_date)
    source_fingerprints = fingerprint_by_period(source_df, arrival_date)
    is_changed_day = arrival_date.isin(
        [
            str(date)
            for date in source_fingerprints
            if source_fingerprints[date] != copied_fingerprints.get(date)
        ]
    )
    if (
        retracted_rows := copied_df.filter(is_changed_day)
        .exceptAll(source_df.filter(is_changed_day))
        .select(arrival_date)
        .take(1)
    ):
        raise ValueError(
            f"Rows that arrived on {retracted_rows[0][0]} were changed or removed after they had been streamed; "
            "run the stream again in a new store_dir"
        )
    return materialize(
        source_df.filter(is_changed_day).exceptAll(copied_df.filter(is_changed_day))
    )


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the configs that are not already set on the session.

    A streaming query copies the session config when it starts, so they are needed only at startup.
    """
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

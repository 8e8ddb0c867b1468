"""Size estimates and limits that control driver collects, read volume, broadcasts and parallelism."""

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pressgauge.functions.numbers import content_hash

# Spark's default input size per task.
TASK_BYTES = 128 * 1024 * 1024
# Maximum on-disk size of a table that is broadcast to avoid shuffling a very large one.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Broadcast limit for tables of mostly keys, whose rows take a few bytes on disk but about 100 in a hash table.
MAX_KEY_LIST_BYTES = 4 * 1024 * 1024
# Upper bound on the calendar periods in a feed: 100 years of days.
MAX_PERIODS = 36_600


class ContentFingerprint(NamedTuple):
    """A row count and a digest that changes whenever any value in those rows changes."""

    rows: int
    digest: str


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result that should be small, such as days or model names. Raise if it exceeds ``limit`` rows."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def fingerprint_by_period(
    df: DataFrame, period: Column
) -> dict[date, ContentFingerprint]:
    """Return a content fingerprint per calendar period, oldest first. ``period`` is the period's start date."""
    aggregated_df = df.groupBy(period).agg(F.count("*"), content_hash(*df.columns))
    periods = sorted(collect_bounded(aggregated_df, MAX_PERIODS, "calendar periods"))
    return {
        start_date: ContentFingerprint(count, f"{count}:{checksum}")
        for start_date, count, checksum in periods
    }


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names to Python."""
    return len(df._jdf.inputFiles())


def estimate_task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the number of tasks needed to read a DataFrame at ``task_bytes`` per task."""
    return math.ceil(estimate_bytes(df) / task_bytes)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is small enough. A larger one uses a shuffle join."""
    return df.hint("broadcast") if estimate_bytes(df) <= max_bytes else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small file-backed DataFrame across all cores before expensive per-row work.

    A large DataFrame is not shuffled.
    """
    num_cores = cores(df.sparkSession)
    is_small = count_files(df) < num_cores and estimate_task_count(df) < num_cores
    return df.repartition(num_cores) if is_small else df


def repartition_by_row_count(
    df: DataFrame,
    key_columns: Sequence[str],
    rows_per_task: int,
    row_count: int | None = None,
) -> DataFrame:
    """Repartition evenly by row count, for expensive per-row work whose cost is unrelated to byte size."""
    row_count = df.count() if row_count is None else row_count
    return df.repartition(
        max(cores(df.sparkSession), row_count // rows_per_task), *key_columns
    )


def next_power_of_two(minimum: float) -> int:
    return 1 << (max(math.ceil(minimum), 1) - 1).bit_length()


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes for a file-backed DataFrame, after column pruning."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

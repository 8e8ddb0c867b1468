"""Store wide rows in Spark bucketed tables so that they can be joined without a shuffle.

A row's *tile* is a hash of its key, and the files are bucketed by tile. Any window or join whose keys include the tile
then needs no exchange. In compressed columnar files, text takes about a quarter of the space it takes in a shuffle.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pressgauge.sources.buckets import MAX_BUCKETS, read_buckets, write_buckets
from pressgauge.sources.files import new_scratch_path
from pressgauge.sources.sizing import cores, estimate_task_count

TILE_COLUMN = "_tile"
# Input size limit per task. Tasks sort rows in memory, where they take about ten times their on-disk size.
BUCKET_BYTES = 32 * 1024 * 1024
# High enough to fill the buckets evenly, and low enough to keep lists of tiles short.
TILES_PER_BUCKET = 256
# Each task writes one file per bucket. Above this bucket count, a shuffle is cheaper than writing that many files.
MAX_UNSHUFFLED_BUCKETS = 256
JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.files.maxPartitionBytes": str(BUCKET_BYTES),
}


@contextmanager
def tiled_join_scope(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure joins to use tile bucketing. Explicit session configs and query results are unaffected."""
    unset_keys = [key for key in JOIN_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, JOIN_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def estimate_bucket_count(*stored: DataFrame) -> int:
    """Estimate the combined bucket count for these tables. Spark assumes the maximum size if statistics are missing."""
    spark = stored[0].sparkSession
    required_buckets = sum(estimate_task_count(df, BUCKET_BYTES) for df in stored)
    return max(
        cores(spark),
        (
            required_buckets
            if required_buckets <= MAX_BUCKETS
            else int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
    )


def with_tile(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add the tile column. Rows with equal keys get the same tile."""
    return rows.withColumn(
        TILE_COLUMN, pmod(xxhash64(*keys), lit(buckets * TILES_PER_BUCKET)).cast("int")
    )


def materialize_tiles(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Materialize rows in the shared scratch directory, bucketed by the tile of their keys, and read them back."""
    spark = rows.sparkSession
    tiled = with_tile(rows, keys, buckets)
    path = new_scratch_path(spark)
    write_tiles(
        (
            tiled
            if buckets <= MAX_UNSHUFFLED_BUCKETS
            else tiled.repartition(buckets, TILE_COLUMN)
        ),
        path,
        buckets,
    )
    return read_tiles(spark, path, rows.schema, buckets)


def write_tiles(tiled: DataFrame, path: str, buckets: int) -> None:
    write_buckets(tiled, path, TILE_COLUMN, buckets)


def read_tiles(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> DataFrame:
    """Read the ``schema`` columns and the tile column from files written by :func:`write_tiles`."""
    return read_buckets(
        spark,
        path,
        f"{schema.toNullable().toDDL()}, {TILE_COLUMN} int",
        TILE_COLUMN,
        buckets,
    )

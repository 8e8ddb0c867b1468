"""Skew-resistant deduplication and joins for data with hot keys."""

from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SALT = 20_000
# Bucket size when both sides of a join are salted. Each pair of buckets produces the square of this many rows.
TILE_ROWS = 2_000
MAX_SALT_BUCKETS = 10_000
# Cap the number of salted keys to bound the broadcast size. Any remaining key holds less than 1/10,000 of all
# rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Null keys form one group.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    descending_order = [desc(column) for column in order_by]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*descending_order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream, no matter how late duplicates arrive. ``id_column`` must be numeric and non-null.

    Spark does no map-side deduplication on streams, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], slice_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs salting."""
    return _top_hot_keys(
        rows.dropna(subset=list(keys)).groupBy(_key_hash(keys)).count(), slice_rows
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], slice_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Like :func:`find_hot_keys`, but for a pre-aggregated table with one row per key and a ``count`` column."""
    return _top_hot_keys(counts.select(_key_hash(keys), "count"), slice_rows)


def reduce_hot_keys(
    rows: DataFrame,
    key: str,
    reducer: Callable[[DataFrame], DataFrame],
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Apply ``reducer`` to the rows of a materialized table whose key is hot or null. Other rows are not shuffled."""
    with_salt_counts = _with_salt_count(
        rows, [key], find_hot_keys(rows, [key], slice_rows)
    )
    is_hot = (col("_slices") > 1) | col(key).isNull()
    return (
        with_salt_counts.filter(~is_hot)
        .unionByName(reducer(with_salt_counts.filter(is_hot)))
        .drop("_slices")
    )


def with_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add the salt column ``_slice``, derived from the ``identity`` columns and partition ID for hot keys and 0 otherwise.

    Hashing ``identity`` spreads the rows within an input partition, and the partition ID spreads exact duplicates.
    A retried task assigns the same salts.
    """
    salt = pmod(
        spark_partition_id() + F.hash(lit(0), *identity).cast("long"), col("_slices")
    ).cast("int")
    return (
        _with_salt_count(rows, keys, hot_keys)
        .withColumn("_slice", salt)
        .drop("_slices")
    )


def replicate_across_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Replicate each hot key's rows once per salt, adding the salt ``_slice`` and the salt count ``_slices``."""
    return _with_salt_count(rows, keys, hot_keys).withColumn(
        "_slice", explode(sequence(lit(0), col("_slices") - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    slice_rows: int = ROWS_PER_SALT,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Join to a materialized right side, salting its hot keys. The ``identity`` columns distinguish its rows.

    Spark's skew join handling considers only input bytes, not output rows, and never splits the right side of a
    left join.
    """
    hot_keys = find_hot_keys(right, keys, slice_rows)
    return join_on_salted_keys(
        replicate_across_salts(left, keys, hot_keys),
        with_salt(right, keys, hot_keys, identity),
        keys,
        how,
    )


def join_on_salted_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join the output of :func:`replicate_across_salts` (left) with the output of :func:`with_salt` (right)."""
    joined = left.join(right.withColumn("_matched", lit(True)), [*keys, "_slice"], how)
    # A hot key always has matches, so drop replicas that hit an empty salt bucket instead of keeping them as unmatched.
    return joined.filter(col("_matched") | (col("_slices") == 1)).drop(
        "_slice", "_slices", "_matched"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two materialized tables that may have hot keys on either or both sides.

    Each side of a hot key is salted into buckets of about ``tile_rows`` rows, and each bucket pair gets its own join key.
    """
    left_hot_keys = find_hot_keys(left, keys, tile_rows)
    right_hot_keys = find_hot_keys(right, keys, tile_rows)

    def salt_and_replicate(
        rows: DataFrame,
        hot_keys: DataFrame,
        other_hot_keys: DataFrame,
        salt_col: str,
        other_salt_col: str,
    ) -> DataFrame:
        salted = with_salt(rows, keys, hot_keys, rows.columns).withColumnRenamed(
            "_slice", salt_col
        )
        return (
            replicate_across_salts(salted, keys, other_hot_keys)
            .withColumnRenamed("_slice", other_salt_col)
            .drop("_slices")
        )

    salted_sides = salt_and_replicate(
        left, left_hot_keys, right_hot_keys, "_row", "_column"
    ), salt_and_replicate(right, right_hot_keys, left_hot_keys, "_column", "_row")
    return DataFrame.join(*salted_sides, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_key_hash")


def _top_hot_keys(counts: DataFrame, slice_rows: int) -> DataFrame:
    hot_key_counts = counts.filter(col("count") > slice_rows)
    salt_count = (
        least(ceil(col("count") / slice_rows), lit(MAX_SALT_BUCKETS))
        .cast("int")
        .alias("_slices")
    )
    return (
        hot_key_counts.orderBy(desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", salt_count)
    )


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.select("*", _key_hash(keys)).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.drop("_key_hash").fillna({"_slices": 1})

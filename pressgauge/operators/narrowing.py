"""Join a batch with a much larger table, pruning that table to the batch's keys before the shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from pressgauge.sources.files import materialize

# This many integer keys take about 50 MB as a hash table.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    batch: DataFrame,
    lookup_df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join ``batch`` with ``deduplicate(lookup_df)`` on ``key``, which must be a non-null integer column.

    ``lookup_df`` is pruned before ``deduplicate`` shuffles it to one row per key. The batch's key range is pushed down
    to the scan, which skips whole row groups when keys increase over time. The keys are then broadcast for a semi join.
    If there are too many to broadcast, Spark applies a runtime Bloom filter instead, within the session's size limits.
    """
    batch = materialize(batch)
    row_count, min_key, max_key = batch.agg(count(key), F.min(key), F.max(key)).first()
    in_range = col(key).between(min_key, max_key)
    candidates = lookup_df.filter(in_range)
    if row_count <= MAX_BROADCAST_KEYS:
        candidates = candidates.join(broadcast(batch.select(key)), key, "left_semi")
    else:
        # This filter drops no rows, but Spark only builds a Bloom filter from a join side that has a filter.
        batch = batch.filter(in_range)
    return batch.join(deduplicate(candidates), key, "left")

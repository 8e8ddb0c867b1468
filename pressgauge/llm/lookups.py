"""Lookup tables for joins, with one row per join key."""

from pyspark.sql import DataFrame

from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import MAX_KEY_LIST_BYTES, broadcast_if_small


def materialize_lookup_table(df: DataFrame, stored: bool = False) -> DataFrame:
    """Materialize ``df``, unless it is already ``stored``, and add a broadcast hint if its files are small.

    Larger tables use a shuffle join. Materializing helps there too: Spark splits a skewed key on the other side across
    tasks only if no aggregation shares the join's shuffle.
    """
    return broadcast_if_small(df if stored else materialize(df), MAX_KEY_LIST_BYTES)

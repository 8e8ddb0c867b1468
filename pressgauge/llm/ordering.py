"""Globally ordered ids and row numbers, assigned in parallel across partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from pressgauge.sources.files import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits, and the partition id in the upper bits.
ROW_BITS = 33


def with_ordered_id(df: DataFrame, col_name: str, *order_by: Column | str) -> DataFrame:
    """Materialize ``df`` with an id column ``col_name`` that increases in the given order but is not consecutive."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn(col_name, monotonically_increasing_id()))


def with_row_number(df: DataFrame, col_name: str, *order_by: Column | str) -> DataFrame:
    """Add a zero-based row number ``col_name`` in the given order. Only per-partition counts go to a single task."""
    with_ids = with_ordered_id(df, col_name, *order_by).withColumn(
        "_part", shiftright(col_name, ROW_BITS)
    )
    preceding_rows = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets = (
        with_ids.groupBy("_part")
        .count()
        .select("_part", preceding_rows.alias("_start"))
    )
    row_number = col("_start") + col(col_name).bitwiseAND(2**ROW_BITS - 1)
    return (
        with_ids.join(broadcast(offsets), "_part")
        .withColumn(col_name, row_number)
        .drop("_part", "_start")
    )

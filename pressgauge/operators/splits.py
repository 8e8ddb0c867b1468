"""Train/test splits of labelled hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from pressgauge.operators.market import MIN_SAMPLES
from pressgauge.operators.series import Series, row_number, series_length

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
# The fraction of rows held out for testing is 1 / TEST_SPLIT_DIVISOR.
TEST_SPLIT_DIVISOR = 5


def split_randomly(rows: DataFrame, series: Series, seed: int) -> DataFrame:
    """Add ``split``, holding out a pseudo-random 20% of each series, rounded up. Single-row series are dropped.

    Rows are ranked by a hash of the seed and the row key, so the split is independent of row order and other series.
    """
    hashed_df = rows.withColumn(
        "_draw", xxhash64(lit(seed), *series.keys, *series.order)
    )
    ranked_df = series.ordered_by("_draw", *series.order).accumulate(
        hashed_df, _place=row_number(), _rows=series_length()
    )
    split = when(
        (col("_place") - 1) * TEST_SPLIT_DIVISOR < col("_rows"), "test"
    ).otherwise("train")
    return ranked_df.filter(col("_rows") >= MIN_SAMPLES).select(
        *rows.columns, split.alias("split")
    )


def with_outcome(
    labelled: DataFrame, series: Series, keep_newest: bool = False
) -> DataFrame:
    """Add the next row's direction, return and time as ``label``, ``next_return`` and ``next_time``.

    The last row of a series has no outcome. It is dropped, or kept with nulls if ``keep_newest`` is set.
    """
    outcomes_df = series.with_next(
        labelled, label="target", next_return="bar_return", next_time="bar_time"
    )
    return (
        outcomes_df if keep_newest else outcomes_df.filter(col("next_time").isNotNull())
    )


def split_by_time(outcomes_df: DataFrame, cutoff: Column) -> DataFrame:
    """Add ``split``: test for rows at or after ``cutoff``, and train for rows whose outcome precedes it.

    The row that straddles the cutoff is dropped, because its label would leak test-period prices into training.
    """
    split = when(col("bar_time") >= cutoff, "test").when(
        col("next_time") < cutoff, "train"
    )
    return outcomes_df.withColumn("split", split).filter(col("split").isNotNull())

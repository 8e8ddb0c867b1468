"""Backtesting of predictions as a long/flat strategy, ignoring transaction costs."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    product,
    struct,
    when,
)

from pressgauge.operators.series import LastNonNull, RunningAggregate, Series


def backtest(signals: DataFrame, series: Series) -> DataFrame:
    """Compute each series' return and maximum drawdown when long where ``prediction`` is 1, and for buy-and-hold.

    Equity starts at 1 and is multiplied by ``1 + next_return`` on each long row. Drawdown is measured from the running
    equity peak, including the initial equity. ``entries`` counts the long rows that do not follow another long row.
    """
    is_long = col("prediction") == 1
    growth = 1 + col("next_return")
    strategies = {"strategy": when(is_long, growth).otherwise(1.0), "hold": growth}
    equity_curves = {
        name: RunningAggregate(factor, product, operator.mul)
        for name, factor in strategies.items()
    }
    df = series.accumulate(
        series.cluster(signals), was_held=LastNonNull(is_long, end=-1), **equity_curves
    )
    df = series.accumulate(
        df,
        **{
            f"{name}_peak": RunningAggregate(col(name), F.max, greatest)
            for name in strategies
        },
    )

    metrics = []
    for name in strategies:
        drawdown = 1 - col(name) / greatest(f"{name}_peak", lit(1.0))
        final_equity = max_by(name, struct(*series.order))
        metrics += [
            (final_equity - 1).alias(f"{name}_return"),
            F.max(drawdown).alias(f"{name}_drawdown"),
        ]
    return df.groupBy(*series.keys).agg(
        count("*").alias("row_count"),
        count_if(is_long).alias("held_rows"),
        count_if(is_long & ~col("was_held").eqNullSafe(True)).alias("entries"),
        *metrics,
    )

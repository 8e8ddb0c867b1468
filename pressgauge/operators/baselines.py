"""Price-only baseline forecasts for benchmarking the news-based models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array

from pressgauge.columns import QUANTILE_COLUMNS, QUANTILE_LEVELS
from pressgauge.functions.numbers import sorted_quantile
from pressgauge.operators.metrics import METRICS, classification_metrics
from pressgauge.operators.series import SeriesWindows, Series

TRAILING_WINDOW_ROWS = 120
# Above this RSI, recent gains outweigh recent losses.
NEUTRAL_RSI = 50


def forecast_trailing_quantiles(
    returns: DataFrame, series: Series, history_rows: int = TRAILING_WINDOW_ROWS
) -> DataFrame:
    """Forecast each return using the quantiles of a trailing window. Rows with no return or no history are dropped."""

    def with_history(df: DataFrame, windows: SeriesWindows) -> DataFrame:
        trailing_returns = collect_list("bar_return").over(
            windows.window.rowsBetween(-history_rows, -1)
        )
        return df.withColumn("_history", trailing_returns)

    history_df = series.sliding(
        returns.dropna(subset="bar_return"), with_history, before=history_rows
    )
    history = col("_history")
    forecasts = (
        sorted_quantile(history, level).alias(name)
        for name, level in zip(QUANTILE_COLUMNS, QUANTILE_LEVELS, strict=True)
    )
    return (
        history_df.filter(size(history) > 0)
        .withColumn("_history", sort_array(history))
        .select(*returns.columns, size(history).alias("history_rows"), *forecasts)
    )


def evaluate_momentum_rule(bars: DataFrame, series: Series) -> DataFrame:
    """Evaluate "the next bar rises if RSI is above 50" per series. Requires ``bar_no``, RSI and ``target`` columns."""
    scores_df = bars.select(
        *series.keys,
        *series.order,
        "bar_no",
        "target",
        F.round("momentum_rsi", 4).alias("score")
    )
    labelled_df = (
        series.numbered_by("bar_no")
        .with_next(scores_df, label="target")
        .dropna(subset=["score", "label"])
    )
    metrics_df = classification_metrics(
        labelled_df, series.keys, score="score", threshold=NEUTRAL_RSI, decimals=4
    )
    row_count = (col("positives") + col("negatives")).alias("row_count")
    return metrics_df.select(*series.keys, row_count, "positives", *METRICS)

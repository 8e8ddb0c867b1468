"""Price-only baseline forecasts and their metrics, used to benchmark models with news features."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.columns import BAR_KEY
from pressgauge.operators.baselines import (
    evaluate_momentum_rule,
    forecast_trailing_quantiles,
)
from pressgauge.operators.indicators import with_momentum, with_returns
from pressgauge.operators.metrics import quantile_loss
from pressgauge.operators.series import select_step
from pressgauge.plans.prices.indicators import transform_bars_by_symbol
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def momentum_baseline_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluates, per symbol, a baseline that predicts the next bar will rise when the RSI is above 50."""
    return transform_bars_by_symbol(
        JobRun(spark, data_dir, settings),
        with_returns,
        with_momentum,
        evaluate_momentum_rule,
    )


def trailing_return_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecasts seven quantiles of each bar's return from the symbol's previous 120 returns."""
    return transform_bars_by_symbol(
        JobRun(spark, data_dir, settings),
        with_returns,
        select_step(*BAR_KEY, "bar_return"),
        forecast_trailing_quantiles,
    )


def quantile_forecast_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes pinball loss and coverage of the trailing quantile forecasts per symbol and quantile level."""
    return quantile_loss(
        trailing_return_quantiles(spark, data_dir, settings), "bar_return", ["symbol"]
    )

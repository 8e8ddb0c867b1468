"""Returns and technical indicators over each symbol's full price history."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.columns import BAR_KEY
from pressgauge.operators.bars import get_latest_bars
from pressgauge.operators.indicator_set import compute_all_indicators
from pressgauge.operators.indicators import (
    accumulation_index,
    money_flow_volume,
    with_momentum,
    with_returns,
)
from pressgauge.operators.series import Series, Step, select_step
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def transform_bars_by_symbol(run: JobRun, *steps: Step) -> DataFrame:
    """Applies ``steps`` to the latest download of each bar. Deduplication and all later windows share one shuffle."""
    return run.symbol_series.route(run.source("price_bars"), _get_latest_bars, *steps)


def bar_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes each bar's sequence number within its symbol, its return, its direction and the next bar's direction."""
    select_returns = select_step(
        *BAR_KEY, "bar_no", "known_close", "bar_return", "target"
    )
    return transform_bars_by_symbol(
        JobRun(spark, data_dir, settings),
        with_returns,
        select_returns,
        _with_next_target,
    )


def indicator_adi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes the accumulation/distribution index, which rises when bars close near their highs on high volume."""
    bars = transform_bars_by_symbol(
        JobRun(spark, data_dir, settings), _with_accumulation_index
    )
    return bars.select(*BAR_KEY, money_flow_volume().alias("money_flow"), "volume_adi")


def indicator_rsi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes the 14-bar relative strength index (RSI), which compares recent gains with recent losses."""
    bars = transform_bars_by_symbol(
        JobRun(spark, data_dir, settings), with_returns, with_momentum
    )
    return bars.select(*BAR_KEY, "avg_gain", "avg_loss", "momentum_rsi")


def indicator_macd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes MACD, the difference between the 12-bar and 26-bar exponential moving averages of the close."""
    bars = transform_bars_by_symbol(
        JobRun(spark, data_dir, settings), with_returns, with_momentum
    )
    return bars.select(*BAR_KEY, "ema_fast", "ema_slow", "trend_macd")


def all_technical_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Computes 86 volume, volatility, trend, momentum and return indicators per bar, as candidate features."""
    return transform_bars_by_symbol(
        JobRun(spark, data_dir, settings), compute_all_indicators
    )


def _get_latest_bars(downloads: DataFrame, series: Series) -> DataFrame:
    return get_latest_bars(series.cluster(downloads))


def _with_next_target(returns: DataFrame, series: Series) -> DataFrame:
    return series.numbered_by("bar_no").with_next(returns, next_target="target")


def _with_accumulation_index(bars: DataFrame, series: Series) -> DataFrame:
    return series.accumulate(bars, volume_adi=accumulation_index())

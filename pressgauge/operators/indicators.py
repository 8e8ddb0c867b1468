"""Bar returns and the three indicators used by the direction models: ADI, RSI and MACD."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from pressgauge.functions.numbers import safe_divide
from pressgauge.operators.series import (
    SeriesWindows,
    LastNonNull,
    RunningSum,
    Series,
    row_number,
)
from pressgauge.operators.smoothing import (
    DecayingSum,
    exponential_moving_average,
    with_decaying_sums,
    span_to_alpha,
)

RSI_ALPHA = 1 / 14
FAST_WEIGHT = span_to_alpha(12)
SLOW_WEIGHT = span_to_alpha(26)
# Exponential moving averages used to compute RSI and MACD.
EMA_COLUMNS = ("avg_gain", "avg_loss", "ema_fast", "ema_slow")


def with_returns(bars: DataFrame, series: Series, **running: RunningSum) -> DataFrame:
    """Add ``bar_no``, ``known_close``, ``previous_close``, ``bar_return``, ``target`` and any given running sums.

    Missing closes are forward-filled. The return is null if the previous close is missing or 0.
    """
    close = col("close_price")
    filled = series.accumulate(
        bars,
        bar_no=row_number(),
        known_close=LastNonNull(close),
        previous_close=LastNonNull(close, end=-1),
        **running,
    )
    with_return = filled.withColumn(
        "bar_return", try_divide("known_close", "previous_close") - 1
    )
    return with_return.withColumn("target", (col("bar_return") > 0).cast("int"))


def money_flow_volume() -> Column:
    """Return a bar's volume weighted by the close's position in its high-low range, or 0 for a flat or incomplete bar."""
    high = col("high_price")
    low = col("low_price")
    close = col("close_price")
    return safe_divide(col("volume") * ((close - low) - (high - close)), high - low)


def accumulation_index() -> RunningSum:
    """Return the accumulation/distribution index (ADI), the running sum of money flow volume."""
    return RunningSum(money_flow_volume())


def with_momentum(
    bars: DataFrame, series: Series, resume_from: str | None = None
) -> DataFrame:
    """Add ``momentum_rsi``, ``trend_macd`` and their four underlying EMAs to the output of :func:`with_returns`.

    ``resume_from`` names a struct column that, if set on a series' first bar, provides the initial EMA state.
    """
    close = col("known_close")
    initial_state = {
        name: col(f"{resume_from}.{name}") if resume_from else lit(None)
        for name in EMA_COLUMNS
    }

    def smooth_price_changes(direction: int, initial_value: Column) -> DecayingSum:
        def weighted_change(windows: SeriesWindows) -> Column:
            price_change = direction * (close - windows.lag(close))
            return when(price_change > 0, RSI_ALPHA * price_change).otherwise(
                initial_value
            )

        return DecayingSum(
            weighted_change, RSI_ALPHA, offset=when(close.isNotNull(), 0.0)
        )

    averages = {
        "avg_gain": smooth_price_changes(1, initial_state["avg_gain"]),
        "avg_loss": smooth_price_changes(-1, initial_state["avg_loss"]),
        "ema_fast": exponential_moving_average(
            "known_close", FAST_WEIGHT, initial_state["ema_fast"]
        ),
        "ema_slow": exponential_moving_average(
            "known_close", SLOW_WEIGHT, initial_state["ema_slow"]
        ),
    }
    gain, loss = col("avg_gain"), col("avg_loss")
    indicators = {
        "momentum_rsi": when(loss == 0, 100.0).otherwise(100 - 100 / (1 + gain / loss)),
        "trend_macd": col("ema_fast") - col("ema_slow"),
    }
    return with_decaying_sums(
        bars, series.numbered_by(series.place or "bar_no"), **averages
    ).withColumns(indicators)

"""The full set of volume, volatility, trend and momentum indicators, with their conventional periods.

There is no warm-up period: partial windows use the available bars. A ratio with a zero or null denominator takes the
indicator's neutral value, a missing high or low falls back to the close, and a missing volume is treated as 0.
No indicator looks ahead to later bars.

All indicators are window functions over a single sort, except for :mod:`pressgauge.operators.parabolic`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    reverse,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from pressgauge.functions.numbers import safe_divide
from pressgauge.operators.indicators import (
    money_flow_volume,
    with_momentum,
    with_returns,
)
from pressgauge.operators.parabolic import with_parabolic_stop
from pressgauge.operators.series import SeriesWindows, LastNonNull, RunningSum, Series
from pressgauge.operators.smoothing import (
    DecayingSum,
    order_by_blocks,
    exponential_moving_average,
    with_decaying_sums,
    span_to_alpha,
)

FAMILY_PREFIXES = ("volume_", "volatility_", "trend_", "momentum_", "others_")
# Know Sure Thing (KST) oscillator components: (rate-of-change period, smoothing period, weight).
KST_COMPONENTS = ((10, 10, 1), (15, 10, 2), (20, 10, 3), (30, 15, 4))
# Ultimate oscillator components: (period, weight).
ULTIMATE_OSCILLATOR_COMPONENTS = ((7, 4), (14, 2), (28, 1))
# Smoothing constants for Kaufman's adaptive moving average (KAMA): fastest in a pure trend, slowest in pure noise.
FASTEST_WEIGHT = span_to_alpha(2)
SLOWEST_WEIGHT = span_to_alpha(30)
# Longest lookback of any chain of fixed windows: the 52-bar Ichimoku midpoint, shifted by 26 bars.
MAX_LOOKBACK_BARS = 52 + 26


def compute_all_indicators(bars: DataFrame, series: Series) -> DataFrame:
    """Return one row per bar with all indicators, prefixed by family. Bars before the first known close get nulls."""
    volume = coalesce("volume", lit(0)).cast("double")
    rows = with_returns(
        bars, series, previous_volume=LastNonNull(volume, end=-1)
    ).select(
        *series.keys,
        *series.order,
        "bar_no",
        "known_close",
        "previous_close",
        "previous_volume",
        coalesce("high_price", "known_close").alias("high"),
        coalesce("low_price", "known_close").alias("low"),
        coalesce("bar_return", lit(0.0)).alias("bar_return"),
        volume.alias("volume"),
        money_flow_volume().alias("flow"),
        col("known_close").isNotNull().alias("priced"),
    )
    # Put bars before the first close in a separate partition to keep them out of the priced bars' windows.
    priced_series = series.divided_by("priced").numbered_by("bar_no")
    rows = _add_cumulative(
        series.cluster(with_parabolic_stop(rows, priced_series)), series
    )
    rows, priced_series = order_by_blocks(rows, priced_series)
    rows = _add_exponential_averages(
        _apply_window_steps(
            with_momentum(rows, priced_series), priced_series, _add_bar_terms
        ),
        priced_series,
    )
    rows = _apply_window_steps(
        rows, priced_series, _add_volume, _add_volatility, _add_trend, _add_oscillators
    )
    indicator_columns = [
        name
        for prefix in FAMILY_PREFIXES
        for name in sorted(rows.columns)
        if name.startswith(prefix)
    ]
    return rows.selectExpr(
        *series.keys,
        *series.order,
        *(
            f"IF(known_close IS NULL, NULL, {name}) AS {name}"
            for name in indicator_columns
        ),
    )


class _RollingStats:
    """Rolling statistics over trailing windows of a series."""

    def __init__(self, windows: SeriesWindows):
        self.frame = windows

    def mean(self, column: Column | str, bars: int) -> Column:
        return avg(column).over(self.frame.trailing(bars))

    def sum(self, column: Column | str, bars: int) -> Column:
        return F.sum(column).over(self.frame.trailing(bars))

    def max(self, column: Column | str, bars: int) -> Column:
        return F.max(column).over(self.frame.trailing(bars))

    def min(self, column: Column | str, bars: int) -> Column:
        return F.min(column).over(self.frame.trailing(bars))

    def values(self, column: str, bars: int) -> Column:
        return collect_list(column).over(self.frame.trailing(bars))

    def ago(self, column: str, bars: int) -> Column:
        """Return the value lagged by ``bars``, falling back to the earliest non-null value in the window."""
        return first(column, ignorenulls=True).over(self.frame.trailing(bars + 1))

    def change(self, column: str) -> Column:
        return col(column) - self.ago(column, 1)

    def growth(self, column: str, bars: int) -> Column:
        return safe_divide(col(column) - self.ago(column, bars), self.ago(column, bars))

    def midpoint(self, bars: int) -> Column:
        return (self.max("high", bars) + self.min("low", bars)) / 2

    def position(self, column: str, bars: int) -> Column:
        """Min-max normalize the value to [0, 1] over the trailing window."""
        return safe_divide(
            col(column) - self.min(column, bars),
            self.max(column, bars) - self.min(column, bars),
        )


def _add_cumulative(rows: DataFrame, series: Series) -> DataFrame:
    """Add on-balance volume, volume-price trend, negative volume index, ADI, and simple, log and cumulative returns."""
    close = col("known_close")
    previous_close = col("previous_close")
    volume = col("volume")
    growth_factor = 1 + col("bar_return")
    volume_decreased = volume < col("previous_volume")
    rows = series.accumulate(
        rows,
        volume_adi=RunningSum(col("flow")),
        volume_obv=RunningSum(
            when(close < previous_close, -volume).when(close.isNotNull(), volume)
        ),
        volume_vpt=RunningSum(volume * col("bar_return")),
        # The negative volume index is a running product, computed as a sum of logs plus counts of zeros and sign flips.
        quiet_log=RunningSum(
            when(
                volume_decreased & (growth_factor != 0), log(F.abs(growth_factor))
            ).otherwise(0.0)
        ),
        quiet_zeros=RunningSum(
            when(volume_decreased & (growth_factor == 0), 1).otherwise(0)
        ),
        quiet_flips=RunningSum(
            when(volume_decreased & (growth_factor < 0), 1).otherwise(0)
        ),
        first_close=LastNonNull(when(previous_close.isNull(), close)),
    )
    running_product = F.pow(lit(-1), "quiet_flips") * exp("quiet_log")
    return rows.withColumns(
        {
            "volume_nvi": when(col("quiet_zeros") > 0, 0.0).otherwise(
                1000 * running_product
            ),
            "others_dr": 100 * col("bar_return"),
            "others_dlr": 100 * coalesce(log1p("bar_return"), lit(0.0)),
            "others_cr": 100
            * safe_divide(close - col("first_close"), col("first_close")),
        }
    ).drop("quiet_log", "quiet_zeros", "quiet_flips", "first_close")


def _apply_window_steps(
    rows: DataFrame,
    series: Series,
    *steps: Callable[[DataFrame, _RollingStats], DataFrame],
) -> DataFrame:
    """Apply rolling-window steps in order. Their combined lookback must not exceed ``MAX_LOOKBACK_BARS``."""

    def apply_steps(df: DataFrame, windows: SeriesWindows) -> DataFrame:
        for step in steps:
            df = step(df, _RollingStats(windows))
        return df

    return series.sliding(rows, apply_steps, before=MAX_LOOKBACK_BARS)


def _add_bar_terms(rows: DataFrame, recent: _RollingStats) -> DataFrame:
    """Add the per-bar inputs to the indicators, such as price change, true range and directional movement."""
    close = col("known_close")
    high = col("high")
    low = col("low")
    previous_close = coalesce("previous_close", "known_close")
    up_move = recent.change("high")
    down_move = -recent.change("low")
    return rows.withColumns(
        {
            "move": close - previous_close,
            "move_size": F.abs(close - previous_close),
            "efficiency": safe_divide(
                F.abs(close - recent.ago("known_close", 10)),
                recent.sum(F.abs(close - previous_close), 10),
            ),
            "force": (close - previous_close) * col("volume"),
            "typical": (high + low + close) / 3,
            "median": (high + low) / 2,
            "spread": high - low,
            "true_range": greatest(high, previous_close) - least(low, previous_close),
            "pressure": close - least(low, previous_close),
            "up_move": when((up_move > down_move) & (up_move > 0), up_move).otherwise(
                0.0
            ),
            "down_move": when(
                (down_move > up_move) & (down_move > 0), down_move
            ).otherwise(0.0),
            "up_swing": F.abs(high - recent.ago("low", 1)),
            "down_swing": F.abs(low - recent.ago("high", 1)),
            "cycle": 100 * recent.position("momentum_rsi", 14),
            "momentum_ppo": 100 * safe_divide(col("trend_macd"), col("ema_slow")),
        }
    )


def _add_exponential_averages(rows: DataFrame, series: Series) -> DataFrame:
    """Add all exponential moving averages, in three passes because some are computed from others."""

    def ema(column: str, bars: int) -> DecayingSum:
        return exponential_moving_average(column, span_to_alpha(bars))

    def wilder_ema(column: str, bars: int) -> DecayingSum:
        return exponential_moving_average(column, 1 / bars)

    def with_stochastic(rows: DataFrame, name: str, column: str) -> DataFrame:
        return _apply_window_steps(
            rows,
            series,
            lambda df, recent: df.withColumn(name, 100 * recent.position(column, 10)),
        )

    kama_alpha = (
        SLOWEST_WEIGHT + col("efficiency") * (FASTEST_WEIGHT - SLOWEST_WEIGHT)
    ) ** 2
    rows = with_decaying_sums(
        rows,
        series,
        momentum_kama=exponential_moving_average("known_close", kama_alpha),
        volume_fi=ema("force", 13),
        volatility_atr=wilder_ema("true_range", 10),
        trend_macd_signal=ema("trend_macd", 9),
        momentum_ppo_signal=ema("momentum_ppo", 9),
        close_15=ema("known_close", 15),
        close_23=ema("known_close", 23),
        close_50=ema("known_close", 50),
        spread_once=ema("spread", 9),
        move_once=ema("move", 25),
        size_once=ema("move_size", 25),
        traded_fast=ema("volume", 12),
        traded_slow=ema("volume", 26),
        mean_range=wilder_ema("true_range", 14),
        mean_up=wilder_ema("up_move", 14),
        mean_down=wilder_ema("down_move", 14),
    )
    mean_up = col("mean_up")
    mean_down = col("mean_down")
    rows = rows.withColumns(
        {
            "momentum_pvo": 100
            * safe_divide(col("traded_fast") - col("traded_slow"), col("traded_slow")),
            "directional": 100
            * safe_divide(F.abs(mean_up - mean_down), mean_up + mean_down),
            "slow_macd": col("close_23") - col("close_50"),
        }
    )
    rows = with_decaying_sums(
        with_stochastic(rows, "macd_position", "slow_macd"),
        series,
        trend_adx=wilder_ema("directional", 14),
        momentum_pvo_signal=ema("momentum_pvo", 9),
        close_15_twice=ema("close_15", 15),
        spread_twice=ema("spread_once", 9),
        move_twice=ema("move_once", 13),
        size_twice=ema("size_once", 13),
        macd_cycle=ema("macd_position", 3),
    )
    # The cycle saturates in a steady trend, so round it to keep floating-point noise from driving its stochastic.
    rows = rows.withColumn("macd_cycle", F.round("macd_cycle", 6))
    return with_decaying_sums(
        with_stochastic(rows, "cycle_position", "macd_cycle"),
        series,
        trend_stc=ema("cycle_position", 3),
        close_15_thrice=ema("close_15_twice", 15),
    )


def _add_volume(rows: DataFrame, recent: _RollingStats) -> DataFrame:
    """Add Chaikin money flow, ease of movement, VWAP and the money flow index."""
    turnover = col("typical") * col("volume")
    rows = rows.withColumns(
        {
            "volume_em": 1e8
            * safe_divide(recent.change("median") * col("spread"), col("volume")),
            "inflow": when(recent.change("typical") > 0, turnover).otherwise(0.0),
            "outflow": when(recent.change("typical") < 0, turnover).otherwise(0.0),
        }
    )
    inflow = recent.sum("inflow", 14)
    outflow = recent.sum("outflow", 14)
    return rows.withColumns(
        {
            "volume_cmf": safe_divide(recent.sum("flow", 20), recent.sum("volume", 20)),
            "volume_sma_em": recent.mean("volume_em", 14),
            "volume_vwap": coalesce(
                try_divide(recent.sum(turnover, 14), recent.sum("volume", 14)),
                "typical",
            ),
            "volume_mfi": 100 * safe_divide(inflow, inflow + outflow, otherwise=0.5),
        }
    )


def _add_volatility(rows: DataFrame, recent: _RollingStats) -> DataFrame:
    """Add Bollinger bands, Keltner and Donchian channels, and the ulcer index."""
    close = col("known_close")
    peak = recent.max("known_close", 14)
    rows = rows.withColumns(
        {
            "volatility_bbm": recent.mean(close, 20),
            "bb_reach": 2 * stddev_pop(close).over(recent.frame.trailing(20)),
            "volatility_kcc": recent.mean("typical", 10),
            "kc_reach": recent.mean("spread", 10),
            "volatility_dcm": recent.midpoint(20),
            "dc_reach": (recent.max("high", 20) - recent.min("low", 20)) / 2,
            "drawdown": 100 * safe_divide(close - peak, peak),
        }
    )
    columns = {"volatility_ui": sqrt(recent.mean(col("drawdown") ** 2, 14))}
    for channel, middle_column in (
        ("bb", "volatility_bbm"),
        ("kc", "volatility_kcc"),
        ("dc", "volatility_dcm"),
    ):
        prefix = f"volatility_{channel}"
        middle = col(middle_column)
        half_width = col(f"{channel}_reach")
        band_position = safe_divide(
            close - middle + half_width, 2 * half_width, otherwise=0.5
        )
        columns |= {
            f"{prefix}h": middle + half_width,
            f"{prefix}l": middle - half_width,
            f"{prefix}w": 100 * safe_divide(2 * half_width, middle),
            f"{prefix}p": band_position,
        }
        if channel != "dc":
            columns |= {
                f"{prefix}hi": (band_position > 1).cast("double"),
                f"{prefix}li": (band_position < 0).cast("double"),
            }
    return rows.withColumns(columns)


def _add_trend(rows: DataFrame, recent: _RollingStats) -> DataFrame:
    """Add moving averages, vortex, TRIX, mass index, detrended price, KST, Ichimoku, ADX lines, CCI and Aroon."""
    rows = rows.withColumns(
        {
            "trend_sma_fast": recent.mean("known_close", 12),
            "trend_sma_slow": recent.mean("known_close", 26),
            "trend_ema_fast": col("ema_fast"),
            "trend_ema_slow": col("ema_slow"),
            "trend_macd_diff": col("trend_macd") - col("trend_macd_signal"),
            "trend_vortex_ind_pos": safe_divide(
                recent.sum("up_swing", 14), recent.sum("true_range", 14), otherwise=1.0
            ),
            "trend_vortex_ind_neg": safe_divide(
                recent.sum("down_swing", 14),
                recent.sum("true_range", 14),
                otherwise=1.0,
            ),
            "trend_trix": 100 * recent.growth("close_15_thrice", 1),
            "trend_mass_index": recent.sum(
                safe_divide(col("spread_once"), col("spread_twice"), otherwise=1.0), 25
            ),
            "trend_dpo": recent.ago("known_close", 11) - col("volatility_bbm"),
            "trend_ichimoku_conv": recent.midpoint(9),
            "trend_ichimoku_base": recent.midpoint(26),
            "trend_ichimoku_a": (recent.midpoint(9) + recent.midpoint(26)) / 2,
            "trend_ichimoku_b": recent.midpoint(52),
            "trend_adx_pos": 100 * safe_divide(col("mean_up"), col("mean_range")),
            "trend_adx_neg": 100 * safe_divide(col("mean_down"), col("mean_range")),
            "typicals": recent.values("typical", 20),
            "typical_mean": recent.mean("typical", 20),
            "highs": recent.values("high", 26),
            "lows": recent.values("low", 26),
            **{
                f"growth_{bars}": recent.growth("known_close", bars)
                for bars, _, _ in KST_COMPONENTS
            },
        }
    )
    mean = col("typical_mean")
    mean_deviation = aggregate(
        "typicals", lit(0.0), lambda acc, x: acc + F.abs(x - mean)
    ) / size("typicals")
    has_variation = array_min("typicals") < array_max("typicals")
    rows = rows.withColumns(
        {
            "trend_vortex_ind_diff": col("trend_vortex_ind_pos")
            - col("trend_vortex_ind_neg"),
            "trend_kst": 100
            * sum(
                weight * recent.mean(f"growth_{bars}", sma_bars)
                for bars, sma_bars, weight in KST_COMPONENTS
            ),
            "trend_visual_ichimoku_a": recent.ago("trend_ichimoku_a", 26),
            "trend_visual_ichimoku_b": recent.ago("trend_ichimoku_b", 26),
            "trend_cci": safe_divide(
                col("typical") - mean, when(has_variation, 0.015 * mean_deviation)
            ),
            "trend_aroon_up": _aroon("highs", array_max("highs")),
            "trend_aroon_down": _aroon("lows", array_min("lows")),
        }
    )
    return rows.withColumn("trend_kst_sig", recent.mean("trend_kst", 9)).withColumns(
        {
            "trend_kst_diff": col("trend_kst") - col("trend_kst_sig"),
            "trend_aroon_ind": col("trend_aroon_up") - col("trend_aroon_down"),
        }
    )


def _add_oscillators(rows: DataFrame, recent: _RollingStats) -> DataFrame:
    """Add stochastics, TSI, the ultimate and awesome oscillators, rate of change, and the PPO and PVO histograms."""
    close = col("known_close")
    lowest_low = recent.min("low", 14)
    ultimate_sum = sum(
        weight
        * safe_divide(
            recent.sum("pressure", bars), recent.sum("true_range", bars), otherwise=0.5
        )
        for bars, weight in ULTIMATE_OSCILLATOR_COMPONENTS
    )
    rows = rows.withColumns(
        {
            "momentum_stoch": 100
            * safe_divide(
                close - lowest_low, recent.max("high", 14) - lowest_low, otherwise=0.5
            ),
            "momentum_stoch_rsi": col("cycle") / 100,
            "momentum_stoch_rsi_k": recent.mean("cycle", 3) / 100,
            "momentum_tsi": 100 * safe_divide(col("move_twice"), col("size_twice")),
            "momentum_uo": 100
            * ultimate_sum
            / sum(weight for _, weight in ULTIMATE_OSCILLATOR_COMPONENTS),
            "momentum_ao": recent.mean("median", 5) - recent.mean("median", 34),
            "momentum_roc": 100 * recent.growth("known_close", 12),
            "momentum_ppo_hist": col("momentum_ppo") - col("momentum_ppo_signal"),
            "momentum_pvo_hist": col("momentum_pvo") - col("momentum_pvo_signal"),
        }
    )
    return rows.withColumns(
        {
            "momentum_wr": col("momentum_stoch") - 100,
            "momentum_stoch_signal": recent.mean("momentum_stoch", 3),
            "momentum_stoch_rsi_d": recent.mean("momentum_stoch_rsi_k", 3),
        }
    )


def _aroon(array_column: str, extreme: Column) -> Column:
    """Compute an Aroon line: 100 if the extreme is on the current bar, falling linearly to 0 after 25 bars."""
    bars_since_extreme = array_position(reverse(array_column), extreme) - 1
    return 100 * (25 - bars_since_extreme) / 25

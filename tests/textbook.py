"""Reference implementations of all 86 indicators in pandas and plain loops. Partial windows use the available bars."""

import numpy as np
import pandas as pd


def ema(values, span):
    return values.ewm(span=span, adjust=False).mean()


def wilder_average(values, periods):
    return values.ewm(alpha=1 / periods, adjust=False).mean()


def rolling_window(values, periods):
    return values.rolling(periods, min_periods=1)


def ago(values, periods):
    return values.shift(periods, fill_value=values.iloc[0])


def share(numerator, denominator, default=0.0):
    return (numerator / denominator.where(denominator != 0)).fillna(default)


def position(values, periods):
    return share(
        values - rolling_window(values, periods).min(),
        rolling_window(values, periods).max() - rolling_window(values, periods).min(),
    )


def relative_strength(close):
    price_change = close - ago(close, 1)
    avg_gain = wilder_average(price_change.clip(lower=0), 14)
    avg_loss = wilder_average((-price_change).clip(lower=0), 14)
    return (100 * avg_gain / (avg_gain + avg_loss)).mask(avg_loss == 0, 100.0)


def kaufman_average(close):
    efficiency_ratio = share(
        (close - ago(close, 10)).abs(),
        rolling_window((close - ago(close, 1)).abs(), 10).sum(),
    )
    averages = [close.iloc[0]]
    for price, alpha in zip(close, (efficiency_ratio * (2 / 3 - 2 / 31) + 2 / 31) ** 2):
        averages.append(alpha * price + (1 - alpha) * averages[-1])
    return pd.Series(averages[1:])


def parabolic_sar(high, low):
    high, low = list(high), list(low)
    sar = low[0]
    extreme_point = high[0]
    acceleration = 0.02
    is_uptrend = True
    states = [(sar, is_uptrend)]
    for i in range(1, len(high)):
        sar += acceleration * (extreme_point - sar)
        if is_uptrend:
            sar = min(sar, *low[max(i - 2, 0) : i])
            if low[i] < sar:
                sar = max(extreme_point, high[i])
                extreme_point = low[i]
                acceleration = 0.02
                is_uptrend = False
            elif high[i] > extreme_point:
                extreme_point = high[i]
                acceleration = min(acceleration + 0.02, 0.2)
        else:
            sar = max(sar, *high[max(i - 2, 0) : i])
            if high[i] > sar:
                sar = min(extreme_point, low[i])
                extreme_point = high[i]
                acceleration = 0.02
                is_uptrend = True
            elif low[i] < extreme_point:
                extreme_point = low[i]
                acceleration = min(acceleration + 0.02, 0.2)
        states.append((sar, is_uptrend))
    return (pd.Series(column) for column in zip(*states))


def all_indicators(bars: pd.DataFrame) -> dict[str, pd.Series]:
    hlcv = bars.high_price, bars.low_price, bars.close_price, bars.volume
    category_funcs = {
        "volume": _volume_indicators,
        "volatility": _volatility_indicators,
        "trend": _trend_indicators,
        "momentum": _momentum_indicators,
        "others": _return_indicators,
    }
    return {
        f"{category}_{name}": values
        for category, func in category_funcs.items()
        for name, values in func(*hlcv).items()
    }


def _true_range(high, low, close):
    return np.maximum(high, ago(close, 1)) - np.minimum(low, ago(close, 1))


def _volume_indicators(high, low, close, volume):
    typical_price = (high + low + close) / 3
    returns = close / ago(close, 1) - 1
    money_flow_volume = volume * (2 * close - low - high) / (high - low)
    raw_money_flow = typical_price * volume
    ease_of_movement = (
        1e8 * (high + low - ago(high + low, 1)) * (high - low) / (2 * volume)
    )
    positive_flow, negative_flow = (
        rolling_window(
            raw_money_flow * (sign * (typical_price - ago(typical_price, 1)) > 0), 14
        ).sum()
        for sign in (1, -1)
    )
    return {
        "adi": money_flow_volume.cumsum(),
        "obv": volume.where(returns >= 0, -volume).cumsum(),
        "cmf": rolling_window(money_flow_volume, 20).sum()
        / rolling_window(volume, 20).sum(),
        "fi": ema((close - ago(close, 1)) * volume, 13),
        "em": ease_of_movement,
        "sma_em": rolling_window(ease_of_movement, 14).mean(),
        "vpt": (volume * returns).cumsum(),
        "vwap": rolling_window(raw_money_flow, 14).sum()
        / rolling_window(volume, 14).sum(),
        "mfi": 100 * share(positive_flow, positive_flow + negative_flow, 0.5),
        "nvi": 1000 * (1 + returns.where(volume.diff() < 0, 0)).cumprod(),
    }


def _volatility_indicators(high, low, close, volume):
    mean = rolling_window(close, 20).mean()
    stddev = rolling_window(close, 20).std(ddof=0)
    channels = {
        "bb": (mean - 2 * stddev, mean + 2 * stddev),
        "kc": tuple(
            rolling_window((4 * band_price - 2 * opposite_price + close) / 3, 10).mean()
            for band_price, opposite_price in ((low, high), (high, low))
        ),
        "dc": (rolling_window(low, 20).min(), rolling_window(high, 20).max()),
    }
    indicators = {
        "atr": wilder_average(_true_range(high, low, close), 10),
        "ui": 100
        * np.sqrt(
            rolling_window(
                (close / rolling_window(close, 14).max() - 1) ** 2, 14
            ).apply(np.mean, raw=True)
        ),
    }
    for name, (lower, upper) in channels.items():
        middle = (lower + upper) / 2
        indicators |= {
            f"{name}l": lower,
            f"{name}h": upper,
            name + ("c" if name == "kc" else "m"): middle,
        }
        indicators |= {
            f"{name}w": 100 * (upper - lower) / middle,
            f"{name}p": share(close - lower, upper - lower, 0.5),
        }
        if name != "dc":
            indicators |= {f"{name}hi": close > upper, f"{name}li": close < lower}
    return indicators


def _trend_indicators(high, low, close, volume):
    def midpoint(periods):
        return (
            rolling_window(high, periods).max() + rolling_window(low, periods).min()
        ) / 2

    typical_price = (high + low + close) / 3
    true_range = _true_range(high, low, close)
    up_move = high - ago(high, 1)
    down_move = ago(low, 1) - low
    plus_dm = wilder_average(
        up_move.where((up_move > down_move) & (up_move > 0), 0), 14
    )
    minus_dm = wilder_average(
        down_move.where((down_move > up_move) & (down_move > 0), 0), 14
    )
    macd = ema(close, 12) - ema(close, 26)
    triple_ema = ema(ema(ema(close, 15), 15), 15)
    kst_params = [(1, 10, 10), (2, 15, 10), (3, 20, 10), (4, 30, 15)]
    kst = 100 * sum(
        weight * rolling_window(close / ago(close, roc_periods) - 1, sma_periods).mean()
        for weight, roc_periods, sma_periods in kst_params
    )
    mean_abs_deviation = rolling_window(typical_price, 20).apply(
        lambda values: np.abs(values - values.mean()).mean(), raw=True
    )
    vortex_movements = (high - ago(low, 1)).abs(), (low - ago(high, 1)).abs()
    vortex_pos, vortex_neg = (
        rolling_window(movement, 14).sum() / rolling_window(true_range, 14).sum()
        for movement in vortex_movements
    )
    bars_since_extremes = (
        rolling_window(values, 26).apply(
            lambda window: np.argmax(window[::-1]), raw=True
        )
        for values in (high, -low)
    )
    aroon_up, aroon_down = (100 - 4 * bars_since for bars_since in bars_since_extremes)
    sar, is_uptrend = parabolic_sar(high, low)
    macd_stoch_d = ema(100 * position(ema(close, 23) - ema(close, 50), 10), 3).round(6)
    return {
        **{"macd": macd, "macd_signal": ema(macd, 9), "macd_diff": macd - ema(macd, 9)},
        **{
            "sma_fast": rolling_window(close, 12).mean(),
            "sma_slow": rolling_window(close, 26).mean(),
        },
        **{"ema_fast": ema(close, 12), "ema_slow": ema(close, 26)},
        **{
            "vortex_ind_pos": vortex_pos,
            "vortex_ind_neg": vortex_neg,
            "vortex_ind_diff": vortex_pos - vortex_neg,
        },
        "trix": 100 * (triple_ema / ago(triple_ema, 1) - 1),
        "mass_index": rolling_window(
            ema(high - low, 9) / ema(ema(high - low, 9), 9), 25
        ).sum(),
        "dpo": ago(close, 11) - rolling_window(close, 20).mean(),
        **{
            "kst": kst,
            "kst_sig": rolling_window(kst, 9).mean(),
            "kst_diff": kst - rolling_window(kst, 9).mean(),
        },
        **{
            "ichimoku_conv": midpoint(9),
            "ichimoku_base": midpoint(26),
            "ichimoku_b": midpoint(52),
        },
        "ichimoku_a": (midpoint(9) + midpoint(26)) / 2,
        "visual_ichimoku_a": ago((midpoint(9) + midpoint(26)) / 2, 26),
        "visual_ichimoku_b": ago(midpoint(52), 26),
        "stc": ema(100 * position(macd_stoch_d, 10), 3),
        "adx": wilder_average(
            100 * share((plus_dm - minus_dm).abs(), plus_dm + minus_dm), 14
        ),
        **{
            "adx_pos": 100 * plus_dm / wilder_average(true_range, 14),
            "adx_neg": 100 * minus_dm / wilder_average(true_range, 14),
        },
        "cci": share(
            typical_price - rolling_window(typical_price, 20).mean(),
            0.015 * mean_abs_deviation,
        ),
        **{
            "aroon_up": aroon_up,
            "aroon_down": aroon_down,
            "aroon_ind": aroon_up - aroon_down,
        },
        **{
            "psar_up": sar.where(is_uptrend),
            "psar_up_indicator": is_uptrend & ~ago(is_uptrend, 1),
        },
        **{
            "psar_down": sar.mask(is_uptrend),
            "psar_down_indicator": ~is_uptrend & ago(is_uptrend, 1),
        },
    }


def _momentum_indicators(high, low, close, volume):
    price_change = close - ago(close, 1)
    rsi = relative_strength(close)
    buying_pressure = close - np.minimum(low, ago(close, 1))
    true_range = _true_range(high, low, close)
    stochastic = (
        100
        * (close - rolling_window(low, 14).min())
        / (rolling_window(high, 14).max() - rolling_window(low, 14).min())
    )
    stoch_rsi_k = rolling_window(position(rsi.round(10), 14), 3).mean()
    indicators = {
        **{"rsi": rsi, "stoch_rsi": position(rsi.round(10), 14)},
        **{
            "stoch_rsi_k": stoch_rsi_k,
            "stoch_rsi_d": rolling_window(stoch_rsi_k, 3).mean(),
        },
        **{
            "stoch": stochastic,
            "stoch_signal": rolling_window(stochastic, 3).mean(),
            "wr": stochastic - 100,
        },
        "tsi": 100
        * share(ema(ema(price_change, 25), 13), ema(ema(price_change.abs(), 25), 13)),
        "uo": 100
        / 7
        * sum(
            28
            / n
            * rolling_window(buying_pressure, n).sum()
            / rolling_window(true_range, n).sum()
            for n in (7, 14, 28)
        ),
        "ao": (
            rolling_window(high + low, 5).mean() - rolling_window(high + low, 34).mean()
        )
        / 2,
        "roc": 100 * (close / ago(close, 12) - 1),
        "kama": kaufman_average(close),
    }
    for name, values in (("ppo", close), ("pvo", volume)):
        oscillator = 100 * (ema(values, 12) / ema(values, 26) - 1)
        indicators |= {
            name: oscillator,
            f"{name}_signal": ema(oscillator, 9),
            f"{name}_hist": oscillator - ema(oscillator, 9),
        }
    return indicators


def _return_indicators(high, low, close, volume):
    gross_return = close / ago(close, 1)
    return {
        "dr": 100 * (gross_return - 1),
        "dlr": 100 * np.log(gross_return),
        "cr": 100 * (close / close.iloc[0] - 1),
    }

"""Tests for the full technical indicator set against reference implementations in pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pressgauge.operators.indicator_set import compute_all_indicators
from pressgauge.operators.parabolic import compute_parabolic_stops
from pressgauge.operators.series import Series
from pressgauge.plans.prices.indicators import all_technical_indicators
from pressgauge.plans.statements import build_query
from tests import textbook
from tests.compare import assert_same_rows, run_sql

BARS, HALT, REOPENING = 30_000, 8_000, 23_000


@pytest.fixture(scope="module")
def bars() -> pd.DataFrame:
    """Return price bars for one symbol with a trading halt spanning half of its history."""
    rng = np.random.default_rng(0)
    is_trading = (np.arange(BARS) < HALT) | (np.arange(BARS) >= REOPENING)
    close = 100 * np.exp((is_trading * rng.normal(size=BARS)).cumsum() / 200)
    high_offset, low_offset = is_trading * rng.random((2, BARS))
    prices = {
        "high_price": close + high_offset,
        "low_price": close - low_offset,
        "close_price": close,
    }
    volume = is_trading * rng.integers(1, 10**6, BARS)
    return pd.DataFrame(
        {"symbol": "A", "bar_time": range(BARS), **prices, "volume": volume}
    )


def compute_indicators_pdf(spark, bars: pd.DataFrame, task_rows: int) -> pd.DataFrame:
    bars_df = spark.createDataFrame(pa.table(bars))
    indicators_df = compute_all_indicators(
        bars_df, Series.measure(bars_df, ["symbol"], ["bar_time"], task_rows)
    )
    return (
        indicators_df.toArrow()
        .to_pandas()
        .set_index("bar_time")
        .sort_index()
        .drop(columns="symbol")
    )


@pytest.fixture(scope="module")
def in_pieces(spark, bars) -> pd.DataFrame:
    return compute_indicators_pdf(spark, bars, task_rows=3_500)


def test_all_indicators_match_reference_from_first_bar(bars, in_pieces):
    expected = textbook.all_indicators(bars[:HALT])
    assert sorted(expected) == sorted(in_pieces) and len(expected) == 86
    for name, values in expected.items():
        np.testing.assert_allclose(
            in_pieces[name][:HALT], values, rtol=1e-7, atol=1e-6, err_msg=name
        )


def test_chunked_and_unchunked_results_match_across_long_halt(spark, bars, in_pieces):
    for name, values in compute_indicators_pdf(spark, bars, task_rows=BARS).items():
        np.testing.assert_allclose(
            in_pieces[name], values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def test_recursive_indicators_preserve_state_across_halt(bars, in_pieces):
    sar, is_uptrend = textbook.parabolic_sar(bars.high_price, bars.low_price)
    np.testing.assert_allclose(in_pieces.trend_psar_up, sar.where(is_uptrend))
    np.testing.assert_allclose(
        in_pieces.momentum_kama, textbook.kaufman_average(bars.close_price)
    )
    # After 9,700 bars without a price change, the averages in the naive recurrence underflow a double.
    comparable_indices = np.r_[: HALT + 9_700, REOPENING:BARS]
    expected = textbook.relative_strength(bars.close_price)
    np.testing.assert_allclose(
        in_pieces.momentum_rsi[comparable_indices],
        expected[comparable_indices],
        atol=1e-6,
    )


def test_dirty_bars_produce_finite_values_and_match_sql_rsi_macd_adi(
    spark, awkward_dir
):
    actual = all_technical_indicators(spark, awkward_dir).toArrow()
    shared_cols = ["symbol", "bar_time", "momentum_rsi", "trend_macd", "volume_adi"]
    expected = run_sql(build_query("stream_bar_indicators"), awkward_dir).select(
        shared_cols
    )
    assert actual.num_rows == expected.num_rows
    assert_same_rows(actual.select(shared_cols).drop_null(), expected.drop_null())

    priced_pdf = (
        actual.to_pandas()
        .dropna(subset="momentum_rsi")
        .drop(columns=["symbol", "bar_time"])
    )
    assert (
        priced_pdf.pop("trend_psar_up").isna()
        != priced_pdf.pop("trend_psar_down").isna()
    ).all()
    assert np.isfinite(priced_pdf).all(axis=None)


def test_parabolic_sar_trails_uptrend_and_resets_to_peak_on_reversal():
    stops = [
        stop[:2]
        for stop in compute_parabolic_stops(
            highs=[11, 12, 13, 14, 11], lows=[10, 11, 12, 13, 9]
        )
    ]
    assert stops == [(10, 1), (10, 1), (10, 1), (pytest.approx(10.18), 1), (14, -1)]

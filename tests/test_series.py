"""Test that running aggregates and smoothing agree whether a series fits in one task or is split into chunks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from pressgauge.operators.indicators import with_momentum, with_returns
from pressgauge.operators.series import (
    LastNonNull,
    RunningSum,
    Series,
    row_number,
    series_length,
)
from pressgauge.operators.smoothing import DecayingSum
from tests.compare import collect_sorted_tuples

PARAMETRIZE_TASK_ROWS = pytest.mark.parametrize(
    "task_rows", [100_000, 500], ids=["whole", "pieces"]
)


@pytest.fixture(scope="module")
def closes() -> pd.DataFrame:
    """Close prices for a hot symbol with a long mid-series null gap, plus constant, single-row and all-null series."""
    hot_prices = 100 + np.random.default_rng(0).normal(size=24_000).cumsum() / 10
    hot_prices[:5] = hot_prices[7_000:13_000] = np.nan
    prices_by_symbol = {
        "HOT": hot_prices,
        "FLAT": np.full(3_000, 40_000.1),
        "ONE": [1.0],
        "NONE": [np.nan] * 3,
    }
    symbol_pdfs = (
        pd.DataFrame(
            {"symbol": symbol, "bar_time": range(len(prices)), "close_price": prices}
        )
        for symbol, prices in sorted(prices_by_symbol.items())
    )
    return pd.concat(symbol_pdfs, ignore_index=True)


def make_spark_series(spark, closes, task_rows):
    df = spark.createDataFrame(
        pa.Table.from_pandas(
            closes.sample(frac=1, random_state=0), preserve_index=False
        )
    )
    return df, Series.measure(df, ["symbol"], ["bar_time"], task_rows)


def to_sorted_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(["symbol", "bar_time"], ignore_index=True)
    )


@PARAMETRIZE_TASK_ROWS
def test_running_aggregates_match_pandas(spark, closes, task_rows):
    df, series = make_spark_series(spark, closes, task_rows)
    close = col("close_price")
    aggregates = {
        "total": RunningSum(close),
        "known": LastNonNull(close),
        "before": LastNonNull(close, end=-1),
    }
    actual = series.accumulate(
        df, place=row_number(), length=series_length(), **aggregates
    )
    actual = to_sorted_pandas(series.with_next(actual, following="close_price"))

    by_symbol = closes.groupby("symbol").close_price
    assert series.in_pieces == (task_rows == 500)
    np.testing.assert_array_equal(actual.place, by_symbol.cumcount() + 1)
    np.testing.assert_array_equal(actual.length, by_symbol.transform("size"))
    np.testing.assert_allclose(
        actual.total, by_symbol.cumsum().groupby(closes.symbol).ffill()
    )
    np.testing.assert_array_equal(actual.known, by_symbol.ffill())
    np.testing.assert_array_equal(
        actual.before, by_symbol.ffill().groupby(closes.symbol).shift()
    )
    np.testing.assert_array_equal(actual.following, by_symbol.shift(-1))


@PARAMETRIZE_TASK_ROWS
def test_momentum_matches_pandas_ewm_over_full_history(spark, closes, task_rows):
    df, series = make_spark_series(spark, closes, task_rows)
    actual = to_sorted_pandas(with_momentum(with_returns(df, series), series))

    filled_closes = closes[closes.symbol == "HOT"].close_price.ffill()
    price_change = filled_closes.diff().fillna(0 * filled_closes)
    gain, loss = (
        change.clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        for change in (price_change, -price_change)
    )
    fast_ema, slow_ema = (
        filled_closes.ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    hot_pdf = actual[actual.symbol == "HOT"]
    # After 6,000 bars with no price change, both averages decay to about 1e-190; their ratio must stay accurate.
    np.testing.assert_allclose(
        hot_pdf.momentum_rsi,
        (100 * gain / (gain + loss)).mask(loss == 0, 100),
        atol=1e-9,
    )
    np.testing.assert_allclose(hot_pdf.trend_macd, fast_ema - slow_ema, atol=1e-10)
    assert set(actual[actual.symbol == "FLAT"].trend_macd) == {0.0}
    assert actual[actual.symbol == "NONE"].momentum_rsi.isna().all()


def test_long_series_keys_are_collected_unless_over_limit(spark, closes, monkeypatch):
    assert sorted(make_spark_series(spark, closes, task_rows=500)[1].long_keys) == [
        "FLAT",
        "HOT",
    ]
    monkeypatch.setattr("pressgauge.operators.series.MAX_LONG_KEYS", 1)
    df, series = make_spark_series(spark, closes, task_rows=500)
    routed_df = series.route(
        df, lambda subset_df, series_plan: subset_df.select(lit(series_plan.in_pieces))
    )
    assert collect_sorted_tuples(routed_df.distinct()) == [(True,)]


def test_window_partition_size_is_bounded_for_hot_series(spark, closes):
    df, series = make_spark_series(spark, closes, task_rows=500)
    sizes_df = series.sliding(
        df,
        lambda subset_df, window: subset_df.withColumn(
            "size", series_length().over(window)
        ),
        before=20,
    )
    assert sizes_df.agg(F.max("size")).first()[0] == 520


def test_hot_series_chunks_are_spread_across_partitions(spark, closes):
    df, series = make_spark_series(spark, closes, task_rows=3_001)
    lead_df = replace(series, partitions=8).with_next(df, following="close_price")
    partition_ids = (
        lead_df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .query("symbol == 'HOT'")
        .task
    )
    assert partition_ids.nunique() == 8 and partition_ids.value_counts().max() == 3_001


def test_momentum_matches_worked_example(spark):
    example = pd.DataFrame(
        {"symbol": "A", "bar_time": range(4), "close_price": [11.0, 13.0, 12.0, 12.0]}
    )
    df, series = make_spark_series(spark, example, task_rows=10)
    actual = to_sorted_pandas(with_momentum(with_returns(df, series), series))
    np.testing.assert_allclose(actual.momentum_rsi, [100, 100, 65, 65])
    np.testing.assert_allclose(
        actual.trend_macd, [0, 0.159544, 0.202953, 0.234650], atol=1e-6
    )


def test_decaying_sum_rejects_weight_that_would_overflow(spark):
    with pytest.raises(ValueError, match="weight"):
        DecayingSum(lit(1), 0.9, lit(0))

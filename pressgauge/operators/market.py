"""Join each country's hourly news with the price bars of its symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pressgauge.columns import (
    BAR_KEY,
    COUNTRY_HOUR_KEY,
    INDICATOR_COLUMNS,
    NEWS_METRIC_COLUMNS,
    PAIR_KEY,
    PAIR_BAR_KEY,
    OHLCV_COLUMNS,
)
from pressgauge.functions.times import floor_hour
from pressgauge.operators.bars import get_latest_bars
from pressgauge.operators.indicators import (
    accumulation_index,
    with_momentum,
    with_returns,
)
from pressgauge.operators.series import ROWS_PER_TASK, Series, row_number, series_length
from pressgauge.sources.sizing import MAX_KEY_LIST_BYTES, broadcast_if_small

# Minimum labelled hours a pair needs to have both a training row and a test row.
MIN_SAMPLES = 2


def with_countries(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``country`` by joining on ``symbol``, producing one row for each pair the symbol belongs to."""
    return rows.join(broadcast_if_small(pairs, MAX_KEY_LIST_BYTES), "symbol")


def pair_series(
    raw_bars: DataFrame, pairs: DataFrame, task_rows: int = ROWS_PER_TASK
) -> Series:
    """Plan the partitioning of all pair series, colocating pairs that share a symbol in one task.

    A symbol's row count is an upper bound for each of its pairs, so the news does not need to be read.
    """
    pair_counts = with_countries(raw_bars.groupBy("symbol").count(), pairs)
    symbol_counts = pair_counts.groupBy("symbol").agg(F.sum("count").alias("count"))
    return Series.from_counts(
        symbol_counts, ["symbol", "country"], ["bar_time"], task_rows
    )


def compute_news_ranges(hourly_news: DataFrame) -> DataFrame:
    """Return the number of news hours and the first and last news hour for each country."""
    return hourly_news.groupBy("country").agg(
        count("*").alias("news_hours"),
        F.min("news_hour").alias("first_hour"),
        F.max("news_hour").alias("last_hour"),
    )


def filter_bars_to_news_range(
    bars: DataFrame, pairs: DataFrame, news_ranges: DataFrame
) -> DataFrame:
    """Return each pair's bars from the start of its country's first news hour to the end of the last."""
    in_news_range = floor_hour(col("bar_time")).between(
        col("first_hour"), col("last_hour")
    )
    pair_bars = with_countries(bars, pairs).join(
        broadcast_if_small(news_ranges), "country"
    )
    return pair_bars.filter(in_news_range).select("country", *bars.columns)


def join_bars_with_hourly_news(
    raw_bars: DataFrame, pairs: DataFrame, hourly_news: DataFrame, series: Series
) -> DataFrame:
    """Inner join each pair's bars with the news metrics of the hour they start in, and add returns.

    Returns are relative to the pair's previous matched bar. Bars are partitioned by symbol before they fan out by
    country, so the join with the pairs, deduplication to the latest download and all later windows share one shuffle.
    """
    by_symbol = series.cluster(raw_bars, "symbol").withColumn(
        "news_hour", floor_hour(col("bar_time"))
    )
    matched = with_countries(by_symbol, pairs).join(
        broadcast_if_small(hourly_news), list(COUNTRY_HOUR_KEY)
    )
    return with_returns(get_latest_bars(matched, series.keys), series).select(
        *PAIR_BAR_KEY,
        "news_hour",
        *NEWS_METRIC_COLUMNS,
        *OHLCV_COLUMNS,
        "known_close",
        "bar_return",
        "target"
    )


def filter_labelled(matched_hours: DataFrame) -> DataFrame:
    """Keep the matched hours that have a non-null return, and therefore a direction label."""
    return matched_hours.filter("bar_return IS NOT NULL")


def with_indicators(hours: DataFrame, series: Series) -> DataFrame:
    """Add ``row_no`` and the three indicators over each pair's labelled hours. Single-row pairs get null indicators."""
    cumulative = series.accumulate(
        hours,
        row_no=row_number(),
        volume_adi=accumulation_index(),
        _rows=series_length(),
    )
    indicator_df = with_momentum(cumulative, series.numbered_by("row_no"))
    indicator_cols = (
        when(col("_rows") > 1, col(name)).alias(name) for name in INDICATOR_COLUMNS
    )
    return indicator_df.select(*hours.columns, "row_no", *indicator_cols)


def assess_readiness(
    raw_bars: DataFrame, pairs: DataFrame, hourly_news: DataFrame, hours: DataFrame
) -> DataFrame:
    """Return each pair's news and bar counts and time ranges, with the first failed precondition as ``status``.

    ``hours`` is the result of :func:`join_bars_with_hourly_news`.
    """
    news_ranges = compute_news_ranges(hourly_news)
    bar_stats = (
        filter_bars_to_news_range(
            raw_bars.select(*BAR_KEY).distinct(), pairs, news_ranges
        )
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("bar_count"),
            F.min("bar_time").alias("first_bar"),
            F.max("bar_time").alias("last_bar"),
        )
    )
    join_stats = hours.groupBy(*PAIR_KEY).agg(
        count("*").alias("joined_rows"), count("bar_return").alias("sample_rows")
    )
    status = (
        when(col("news_hours") == 0, "no_news")
        .when(col("bar_count") == 0, "no_bars")
        .when(col("joined_rows") == 0, "no_shared_hour")
        .when(col("sample_rows") < MIN_SAMPLES, "too_few")
        .otherwise("ready")
    )
    pair_stats = (
        pairs.join(news_ranges, "country", "left")
        .join(bar_stats, list(PAIR_KEY), "left")
        .join(join_stats, list(PAIR_KEY), "left")
    )
    return pair_stats.fillna(0).withColumn("status", status)

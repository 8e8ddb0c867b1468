"""Aggregation of news over the interval between consecutive bars, including market closures of any length."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from pressgauge.columns import BAR_KEY, NEWS_METRIC_COLUMNS
from pressgauge.functions.times import time_literal
from pressgauge.operators.series import ROWS_PER_TASK, LastNonNull, RunningSum, Series
from pressgauge.operators.totals import (
    TOTAL_COLUMNS,
    measures_from_totals,
    news_total_aggregates,
)
from pressgauge.sources.files import materialize


def build_bar_intervals(
    downloads: DataFrame, series: Series, since: datetime
) -> DataFrame:
    """Return each symbol's bar times at or after ``since``, with a ``previous_bar_time`` that may precede ``since``."""
    bar_times = series.cluster(downloads.select(*BAR_KEY)).distinct()
    intervals = series.accumulate(
        bar_times, previous_bar_time=LastNonNull(col("bar_time"), end=-1)
    )
    return intervals.filter(col("bar_time") >= time_literal(since))


def with_interval_news(
    intervals: DataFrame,
    events: DataFrame,
    weight: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the country's six news metrics from ``previous_bar_time`` (inclusive) to ``bar_time`` (exclusive).

    A range join would pair every event with every symbol in its country. Instead, prefix sums are computed once
    per country, and each interval's totals are the difference between the sums at its two boundaries.
    """
    news = (
        events.filter(col("added_time").isNotNull())
        .groupBy("country", col("added_time").alias("time"))
        .agg(lit(True).alias("is_news"), *news_total_aggregates(weight))
    )
    boundaries = intervals.select(
        "country", explode(array("previous_bar_time", "bar_time")).alias("time")
    )
    boundaries = boundaries.dropna().distinct().withColumn("is_news", lit(False))
    timeline = materialize(news.unionByName(boundaries, allowMissingColumns=True))

    # A boundary sorts before news with the same timestamp, so that news is assigned to the next interval.
    series = Series.measure(timeline, ["country"], ["time", "is_news"], rows_per_task)
    prefix_sums = series.accumulate(
        timeline, **{name: RunningSum(col(name)) for name in TOTAL_COLUMNS}
    )
    totals = materialize(
        prefix_sums.filter(~col("is_news")).select(
            "country", "time", struct(*TOTAL_COLUMNS).alias("totals")
        )
    )
    joined = intervals.join(
        totals.toDF("country", "bar_time", "_at_end"), ["country", "bar_time"]
    ).join(
        totals.toDF("country", "previous_bar_time", "_at_start"),
        ["country", "previous_bar_time"],
        "left",
    )
    return joined.withColumns(measures_from_totals(_interval_total)).select(
        *intervals.columns, *NEWS_METRIC_COLUMNS
    )


def _interval_total(name: str) -> Column:
    return coalesce(col("_at_end")[name], lit(0)) - coalesce(
        col("_at_start")[name], lit(0)
    )

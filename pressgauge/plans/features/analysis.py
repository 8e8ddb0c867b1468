"""Exploratory analysis jobs that examine the relationship between news and prices before any model is fitted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pressgauge.columns import FEATURE_COLUMNS, PAIR_BAR_KEY
from pressgauge.operators.association import (
    compute_lead_correlations,
    summarize_returns_by_band,
)
from pressgauge.operators.intervals import build_bar_intervals, with_interval_news
from pressgauge.operators.market import with_countries
from pressgauge.operators.news import with_document_counts, extract_row_count
from pressgauge.operators.series import select_step
from pressgauge.operators.sketches import approx_binned_auc
from pressgauge.operators.splits import IS_TRAIN, with_outcome
from pressgauge.plans.features.stages import (
    materialize_forecast_table,
    build_labelled_hours,
    build_readiness_report,
)
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize


def pair_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each pair's news and bar counts, and any issue that would block its analysis."""
    return build_readiness_report(JobRun(spark, data_dir, settings))


def news_between_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the news since the previous bar for each bar, so that nights, weekends and holidays are included."""
    run = JobRun(spark, data_dir, settings)
    stages = NewsStages(run)
    interval_step = partial(build_bar_intervals, since=settings.lookback.start)
    symbol_intervals_df = materialize(
        run.symbol_series.route(run.source("price_bars"), interval_step)
    )
    intervals_df = with_countries(symbol_intervals_df, run.pairs).select(
        *PAIR_BAR_KEY, "previous_bar_time"
    )
    events_df = with_document_counts(stages.articles(), stages.annotations())
    metrics_df = with_interval_news(
        intervals_df, events_df, extract_row_count(), settings.task_rows
    )
    return metrics_df.select(
        *intervals_df.columns,
        "event_count",
        "total_mentions",
        "avg_tone",
        "avg_goldstein"
    )


def news_return_lag_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate each news metric with the returns of the current and next six rows, to test if news leads prices."""
    return build_labelled_hours(
        JobRun(spark, data_dir, settings), compute_lead_correlations
    )


def returns_by_news_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare forward returns across tone and impact bands for each country."""
    projection = select_step(
        *PAIR_BAR_KEY, "avg_tone", "avg_goldstein", "bar_return", "target"
    )
    return summarize_returns_by_band(
        build_labelled_hours(
            JobRun(spark, data_dir, settings), projection, with_outcome
        )
    )


def approx_feature_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each feature's univariate ROC AUC for the next direction in the training period, to within 0.005."""
    train_df = materialize_forecast_table(JobRun(spark, data_dir, settings)).filter(
        IS_TRAIN
    )
    return approx_binned_auc(train_df, FEATURE_COLUMNS, "label").withColumnRenamed(
        "roc_auc", "auc_estimate"
    )

"""Jobs that turn news and prices into labelled, scaled and split tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pressgauge.columns import (
    BAR_KEY,
    FEATURE_COLUMNS,
    PAIR_KEY,
    PAIR_BAR_KEY,
    OHLCV_COLUMNS,
)
from pressgauge.operators import calendar, market, splits
from pressgauge.operators.bars import get_latest_bars
from pressgauge.operators.scaling import apply_scaler, scaler_report
from pressgauge.operators.series import select_step
from pressgauge.plans.features.stages import (
    build_feature_rows,
    materialize_forecast_table,
    build_labelled_hours,
    build_matched_hours,
    fit_and_save_scaler,
)
from pressgauge.plans.news.stages import get_hourly_news
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize

logger = logging.getLogger(__name__)


def load_bars_for_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each pair's bars within the time range of its country's news, and report pairs with no bars."""
    run = JobRun(spark, data_dir, settings)
    news_ranges_df = market.compute_news_ranges(get_hourly_news(run))
    latest_bars_df = get_latest_bars(run.pair_downloads).select(
        *BAR_KEY, *OHLCV_COLUMNS
    )
    pair_bars_df = run.write(
        "pair_bars",
        market.filter_bars_to_news_range(latest_bars_df, run.pairs, news_ranges_df),
    )
    reason = (
        when(col("news_hours").isNull(), "no_news").otherwise("no_bars").alias("reason")
    )
    missing_pairs_df = (
        _find_missing_pairs(run, pair_bars_df)
        .join(news_ranges_df, "country", "left")
        .select(*PAIR_KEY, reason)
    )
    run.report("pairs_without_bars", missing_pairs_df, "pairs have no news or no bars")
    return pair_bars_df


def label_market_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each pair's bars with its country's hourly news and label them by whether the price rose.

    Returns are computed from the pair's previous matched bar, so they span nights and hours without news. Pairs
    whose news and bars have no hour in common are reported.
    """
    run = JobRun(spark, data_dir, settings)
    matched_df = materialize(build_matched_hours(run))
    run.report(
        "pairs_without_shared_hour",
        _find_missing_pairs(run, matched_df),
        "pairs have no hour with both news and a bar",
    )
    return market.filter_labelled(matched_df)


def market_hour_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the nine unscaled features for each labelled hour: six news metrics and three price indicators."""
    return build_feature_rows(JobRun(spark, data_dir, settings))


def fit_feature_scaler(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and save the scaler, returning the mean, standard deviation and ``usable`` flag per pair and feature."""
    run = JobRun(spark, data_dir, settings)
    return scaler_report(
        fit_and_save_scaler(run, "feature_scaler", build_feature_rows(run))
    )


def build_training_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the table for modelling same-hour direction, with features scaled per pair and calendar fields.

    The stored ``training_table`` also has prices, volume and one-hot columns for each observed weekday, month and hour.
    The scaler is fitted on all rows; use :func:`build_forecast_table` for forecasting without data leakage.
    """
    run = JobRun(spark, data_dir, settings)
    features_df = calendar.with_calendar(
        materialize(build_feature_rows(run, *OHLCV_COLUMNS))
    ).withColumn("minute", lit(0))
    scaler = fit_and_save_scaler(run, "feature_scaler", features_df)
    unusable_df = (
        scaler_report(scaler).filter(~col("usable")).select(*PAIR_KEY, "feature")
    )
    run.report(
        "unusable_features", unusable_df, "features are null throughout their pair"
    )

    training_df = apply_scaler(features_df, scaler)
    if one_hot := calendar.one_hot_columns(calendar.pooled_categories(features_df)):
        training_df = run.write(
            "training_table",
            training_df.withColumns(one_hot),
            features=list(FEATURE_COLUMNS),
            one_hot=list(one_hot),
        )
    else:
        logger.warning("No pair has a labelled hour, so no training table is written")
    return training_df.select(
        *PAIR_BAR_KEY,
        *FEATURE_COLUMNS,
        *calendar.CALENDAR_FIELDS,
        "minute",
        "bar_return",
        "target",
    )


def build_forecast_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the forecast table, with next-row outcomes, a time-based split and a scaler fitted on the training rows.

    No test-period price leaks into a training row. The table and its scaler are both saved.
    """
    return materialize_forecast_table(JobRun(spark, data_dir, settings)).drop(
        "bar_return"
    )


def shuffled_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply a reproducible random 80/20 train/test split to each pair's labelled hours."""
    split_step = partial(splits.split_randomly, seed=settings.models.seed)
    return build_labelled_hours(
        JobRun(spark, data_dir, settings),
        select_step(*PAIR_BAR_KEY, "target"),
        split_step,
    )


def calendar_one_hot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One-hot encode each bar's weekday, month and hour using its symbol's observed categories, which are saved."""
    run = JobRun(spark, data_dir, settings)
    bar_times_df = run.source("price_bars").select(*BAR_KEY)
    categories_df = run.write(
        "calendar_categories",
        calendar.fit_categories(calendar.with_calendar(bar_times_df), ["symbol"]),
    )
    return calendar.encode_per_series(
        calendar.with_calendar(bar_times_df.distinct()), categories_df
    )


def _find_missing_pairs(run: JobRun, rows: DataFrame) -> DataFrame:
    return run.pairs.join(
        rows.select(*PAIR_KEY).distinct(), list(PAIR_KEY), "left_anti"
    )

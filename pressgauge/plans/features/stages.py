"""Pipeline stages that transform hourly news and bars into model input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pressgauge.columns import FEATURE_COLUMNS, PAIR_BAR_KEY
from pressgauge.functions.times import time_literal
from pressgauge.operators import market
from pressgauge.operators.metrics import with_prediction
from pressgauge.operators.scaling import apply_scaler, fit_scaler
from pressgauge.operators.series import Series, Step, select_step
from pressgauge.operators.splits import IS_TRAIN, split_by_time, with_outcome
from pressgauge.plans.features.basis import FORECAST_SCALER, period_metadata
from pressgauge.plans.news.stages import get_hourly_news
from pressgauge.plans.run import JobRun
from pressgauge.sources.files import materialize

# Forecast table columns that are retained in scored output.
SCORED_ROW_COLUMNS = (*PAIR_BAR_KEY, "split", "label")


def build_matched_hours(run: JobRun, *then: Step) -> DataFrame:
    """Join each pair's bars with hourly news, returning the matched bars with news metrics, return and direction.

    Here and in downstream stages, ``then`` holds additional per-pair steps that reuse the shuffle of the bars.
    """
    hourly_news_df, series = _prepare_news_and_series(run)

    def join_news(downloads_df: DataFrame, plan: Series) -> DataFrame:
        return market.join_bars_with_hourly_news(
            downloads_df, run.pairs, hourly_news_df, plan
        )

    return series.route(run.pair_downloads, join_news, *then)


def build_labelled_hours(run: JobRun, *then: Step) -> DataFrame:
    """Return the matched hours that have a price return."""
    return build_matched_hours(
        run, lambda matched_df, _: market.filter_labelled(matched_df), *then
    )


def build_readiness_report(run: JobRun) -> DataFrame:
    """Report how far each pair progresses through the labelling pipeline."""
    matched_df = build_matched_hours(run)
    return market.assess_readiness(
        run.pair_downloads, run.pairs, get_hourly_news(run), matched_df
    )


def build_feature_rows(
    run: JobRun, *extra_columns: str, then: Sequence[Step] = ()
) -> DataFrame:
    """Build the nine unscaled features for each labelled hour, with its return, direction and any ``extra_columns``."""
    projection = select_step(
        *PAIR_BAR_KEY, *FEATURE_COLUMNS, "bar_return", "target", *extra_columns
    )
    return build_labelled_hours(run, market.with_indicators, projection, *then)


def fit_and_save_scaler(run: JobRun, table_name: str, df: DataFrame) -> DataFrame:
    """Fit a per-pair scaler on ``df`` and save it with the feature order and period metadata for later scoring."""
    return run.write(
        table_name,
        fit_scaler(df),
        features=list(FEATURE_COLUMNS),
        **period_metadata(run.settings)
    )


def build_outcome_rows(run: JobRun, keep_newest: bool = False) -> DataFrame:
    """Build unscaled features with the next row's outcome. Each pair's latest row, if kept, has null ``next_time``."""

    def add_outcome(features_df: DataFrame, series: Series) -> DataFrame:
        return with_outcome(features_df, series.numbered_by("row_no"), keep_newest)

    return build_feature_rows(run, "row_no", then=[add_outcome]).drop(
        "row_no", "target"
    )


def build_forecast_rows(run: JobRun) -> DataFrame:
    """Return the rows that have an outcome, split into train and test at the start of the test period."""
    return _split_train_test(run, build_outcome_rows(run))


def materialize_forecast_table(run: JobRun) -> DataFrame:
    """Build and save the forecast table and its scaler, or reuse the stored table if configured to.

    The scaler is fitted on each pair's training period only.
    """
    if run.settings.reuse_forecast_table:
        return run.table("forecast_table").read()
    return _write_forecast_table(run, materialize(build_forecast_rows(run)))


def materialize_forecast_table_with_latest(
    run: JobRun,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the forecast table and, if it was rebuilt, each pair's latest unscaled row from the same pass."""
    if run.settings.reuse_forecast_table:
        return materialize_forecast_table(run), None
    outcomes_df = materialize(build_outcome_rows(run, keep_newest=True))
    forecast_df = _write_forecast_table(
        run, _split_train_test(run, outcomes_df.filter("next_time IS NOT NULL"))
    )
    return forecast_df, outcomes_df.filter("next_time IS NULL")


def build_forecast_view(run: JobRun) -> DataFrame:
    """Return the rows of :func:`materialize_forecast_table` without overwriting the table, for one-off reads."""
    if run.settings.reuse_forecast_table:
        return materialize_forecast_table(run)
    unscaled_df = materialize(build_forecast_rows(run))
    return _scale_features(
        unscaled_df, materialize(fit_scaler(unscaled_df.filter(IS_TRAIN)))
    )


def empty_scored_result(empty_df: DataFrame) -> DataFrame:
    """Return an empty result with the scored schema, for jobs that have no training rows."""
    return with_prediction(empty_df.selectExpr("*", "double(NULL) AS probability"))


def _prepare_news_and_series(run: JobRun) -> tuple[DataFrame, Series]:
    """Compute the hourly news and the per-pair series plan concurrently, since they read different tables."""
    hourly_news_df, series = run.side_by_side(
        lambda: get_hourly_news(run), lambda: run.pair_series
    )
    return hourly_news_df, series


def _split_train_test(run: JobRun, outcomes_df: DataFrame) -> DataFrame:
    return split_by_time(outcomes_df, time_literal(run.settings.cut_time)).drop(
        "next_time"
    )


def _write_forecast_table(run: JobRun, df: DataFrame) -> DataFrame:
    scaled_df = _scale_features(
        df, fit_and_save_scaler(run, FORECAST_SCALER, df.filter(IS_TRAIN))
    )
    return run.write(
        "forecast_table",
        scaled_df,
        features=list(FEATURE_COLUMNS),
        **period_metadata(run.settings)
    )


def _scale_features(df: DataFrame, scaler: DataFrame) -> DataFrame:
    scaled_df = apply_scaler(df, scaler, unusable=0.0)
    return scaled_df.select(
        *PAIR_BAR_KEY, "split", *FEATURE_COLUMNS, "label", "next_return", "bar_return"
    )

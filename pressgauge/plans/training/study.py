"""End-to-end study pipeline: load news and prices, build features, split, train, evaluate and explain."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pressgauge.columns import FEATURE_COLUMNS, PAIR_KEY, PAIR_BAR_KEY
from pressgauge.models.arrays import create_small_df
from pressgauge.models.families import DirectionModel, load_model, train_model
from pressgauge.operators.metrics import (
    METRICS,
    classification_metrics,
    feature_importance,
)
from pressgauge.operators.scaling import apply_scaler
from pressgauge.operators.splits import IS_TEST, IS_TRAIN, split_randomly
from pressgauge.plans.features.stages import (
    build_feature_rows,
    build_readiness_report,
    fit_and_save_scaler,
)
from pressgauge.plans.news.stages import get_hourly_news
from pressgauge.plans.run import JobRun
from pressgauge.plans.training.tuning import EPOCH_SCHEMA, train_keeping_best
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import broadcast_if_small

logger = logging.getLogger(__name__)

# Stop reasons by readiness status, latest pipeline stage first. The furthest stage reached by any pair is reported.
STOP_MESSAGES = {
    "too_few": "No pair has the two labelled hours that a split into training and test rows needs",
    "no_shared_hour": "The news and the price bars share no hour; check the date ranges and time zones",
    "no_bars": "No price bars were found in the time range of the news",
    "no_news": "No news was found for these countries and this lookback",
}


def run_direction_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the end-to-end study with the configured model (boosted trees by default).

    The target is the price direction of the same market hour, and a random 20% of each pair's hours form the test set.
    The result contains each row's probability and its pair's test metrics. The model, the pooled ``metrics``, the test
    rows' ``attributions`` and the ``feature_ranking`` are written under ``study/``.

    If no pair has two labelled hours, log the reason, write it to ``reports/study_stopped`` and return no rows.
    """
    run = JobRun(spark, data_dir, settings)
    return _run_study(run, _study_rows(run))


def run_network_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the end-to-end study with the gated network, keeping the checkpoint with the best test accuracy."""
    return run_direction_study(spark, data_dir, replace(settings, model_name="network"))


def run_intraday_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the end-to-end study on sub-hourly bars resampled to UTC hours, and also return the scaled features.

    The resampled bars are written to ``merged_bars``, which any other job can use as its ``price_bars`` input.
    """
    run = JobRun(spark, data_dir, replace(settings, bar_source="intraday_bars"))
    features_df = _study_rows(run)
    # Null features are imputed with 0 for the model. Track them in a bitmask to restore them after scoring without a join.
    null_mask = sum(
        col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(FEATURE_COLUMNS)
    )
    scores_df = _run_study(
        run,
        features_df.withColumn("null_bits", null_mask),
        [*FEATURE_COLUMNS, "bar_return", "null_bits"],
    )
    restored_cols = {
        name: expr(f"if(getbit(null_bits, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(FEATURE_COLUMNS)
    }
    return scores_df.withColumns(restored_cols).drop("null_bits")


def _study_rows(run: JobRun) -> DataFrame:
    """Build standardized feature rows with a train/test split. A feature that is all null for a pair stays null."""
    run.side_by_side(partial(get_hourly_news, run, keep=True), lambda: run.pair_series)
    features_df = materialize(
        build_feature_rows(
            run, then=[partial(split_randomly, seed=run.settings.models.seed)]
        )
    )
    return (
        features_df
        if features_df.isEmpty()
        else apply_scaler(
            features_df, fit_and_save_scaler(run, "study/scaler", features_df)
        )
    )


def _run_study(
    run: JobRun, scaled_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    settings = run.settings
    output_cols = [*PAIR_BAR_KEY, *passthrough_cols, "split", "target"]
    if scaled_df.isEmpty():
        _log_stop_reason(run)
        null_score_exprs = [
            f"double(NULL) AS {name}" for name in ("probability", *METRICS)
        ]
        null_epoch_exprs = (
            ["int(NULL) AS best_epoch"] if settings.model_name == "network" else []
        )
        return scaled_df.selectExpr(*output_cols, *null_score_exprs, *null_epoch_exprs)
    features_df = run.write(
        "study/rows",
        scaled_df.fillna(0.0, list(FEATURE_COLUMNS)),
        features=list(FEATURE_COLUMNS),
    )
    if settings.model_name == "network":
        model, best_epoch = _train_by_epochs(run, features_df)
        return _evaluate(run, features_df, model, output_cols).withColumn(
            "best_epoch", lit(best_epoch)
        )
    model = train_model(
        settings.model_name,
        features_df.filter(IS_TRAIN),
        "target",
        run.table("study/model"),
        settings.models,
    )
    return _evaluate(run, features_df, model, output_cols)


def _log_stop_reason(run: JobRun) -> None:
    statuses = {
        row["status"]
        for row in build_readiness_report(run)
        .select("status")
        .distinct()
        .take(len(STOP_MESSAGES))
    }
    reason = STOP_MESSAGES[
        next((status for status in STOP_MESSAGES if status in statuses), "no_news")
    ]
    run.write(
        "reports/study_stopped",
        create_small_df(run.spark, [{"reason": reason}], "reason string"),
    )
    logger.warning("The study stopped: %s", reason)


def _train_by_epochs(run: JobRun, rows: DataFrame) -> tuple[DirectionModel, int]:
    model_table = run.table("study/model")
    history = train_keeping_best(run, rows, "target", model_table)
    run.write(
        "study/epochs",
        create_small_df(run.spark, list(map(asdict, history)), EPOCH_SCHEMA),
    )
    if any(epoch.saved for epoch in history):
        return load_model(model_table), model_table.notes["epoch"]
    # Every epoch had zero test accuracy, so no checkpoint was saved. Ties go to the first epoch, so retrain for one.
    model_settings = run.settings.models
    single_epoch_settings = replace(
        model_settings, network=replace(model_settings.network, epochs=1)
    )
    return (
        train_model(
            "network",
            rows.filter(IS_TRAIN),
            "target",
            model_table,
            single_epoch_settings,
        ),
        1,
    )


def _evaluate(
    run: JobRun, rows: DataFrame, model: DirectionModel, keep: Sequence[str]
) -> DataFrame:
    scores_df, _ = run.side_by_side(
        partial(_score, run, rows, model, keep), partial(_explain, run, rows, model)
    )
    return scores_df


def _score(
    run: JobRun, rows: DataFrame, model: DirectionModel, keep: Sequence[str]
) -> DataFrame:
    scores_df = run.write("study/scores", model.score(rows, keep))
    test_scores_df = scores_df.filter(IS_TEST)
    pooled_metrics_df = run.write(
        "study/metrics",
        classification_metrics(test_scores_df, ["split"], label="target"),
    )
    logger.info("Test metrics: %s", pooled_metrics_df.select(*METRICS).first().asDict())
    pair_metrics_df = classification_metrics(
        test_scores_df, PAIR_KEY, label="target"
    ).select(*PAIR_KEY, *METRICS)
    return scores_df.join(
        broadcast_if_small(run.write("study/pair_metrics", pair_metrics_df)),
        list(PAIR_KEY),
    )


def _explain(run: JobRun, rows: DataFrame, model: DirectionModel) -> None:
    attributions_df = run.write(
        "study/attributions",
        model.explain(rows.filter(IS_TEST), [*PAIR_BAR_KEY, "split"]),
    )
    run.write("study/feature_ranking", feature_importance(attributions_df, ["split"]))

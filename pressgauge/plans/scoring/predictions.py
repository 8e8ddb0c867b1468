"""Batch inference with a model saved by a training job."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.columns import PAIR_KEY, PAIR_BAR_KEY
from pressgauge.models.families import load_model
from pressgauge.operators.keys import get_latest_records
from pressgauge.operators.metrics import with_prediction
from pressgauge.operators.scaling import apply_scaler
from pressgauge.operators.splits import IS_TRAIN
from pressgauge.plans.features.basis import align_lookback_to_basis
from pressgauge.plans.features.stages import (
    build_feature_rows,
    materialize_forecast_table_with_latest,
    empty_scored_result,
)
from pressgauge.plans.run import JobRun
from pressgauge.plans.training.classifiers import stored_forecast_model
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def predict_next_direction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict whether each pair's price will rise between its latest market hour and the next.

    The latest hour has no label yet, so it is not in any training table. The job applies the saved model named in the
    settings, training it first only if it does not exist. The scaler and the start of the indicator history are loaded
    with the model, so neither another job nor a later ``as_of`` changes a bar's prediction. Pairs unknown to the
    scaler get no prediction. The result is written to the ``next_direction`` table.
    """
    run = JobRun(spark, data_dir, settings)
    model_table = run.table(f"models/{settings.model_name}")
    latest_df = None
    if "history_start" not in model_table.notes:
        forecast_df, latest_df = materialize_forecast_table_with_latest(run)
        train_df = forecast_df.filter(IS_TRAIN)
        if train_df.isEmpty():
            return empty_scored_result(train_df.select(*PAIR_BAR_KEY))
        stored_forecast_model(run, settings.model_name, train_df)
        model_table = run.table(f"models/{settings.model_name}")
    if latest_df is None:
        latest_df = get_latest_records(
            build_feature_rows(align_lookback_to_basis(run, model_table)),
            PAIR_KEY,
            "bar_time",
        )
    scaled_df = apply_scaler(latest_df, model_table.attachment(), unusable=0.0)
    return run.write(
        "next_direction",
        with_prediction(load_model(model_table).score(scaled_df, PAIR_BAR_KEY)),
    )

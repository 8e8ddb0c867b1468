"""Tests for the model training, comparison and explanation jobs, run on the fixture tables."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from pressgauge.columns import FEATURE_COLUMNS, PAIR_KEY, PAIR_BAR_KEY
from pressgauge.operators import market
from pressgauge.operators.metrics import METRICS
from pressgauge.plans.features.analysis import approx_feature_auc
from pressgauge.plans.features.tables import build_forecast_table, shuffled_split
from pressgauge.plans.run import JobRun
from pressgauge.plans.scoring import predictions, saved_models
from pressgauge.plans.statements import build_query
from pressgauge.plans.training import study
from pressgauge.settings import Settings
from pressgauge.sources.readers import read_table
from tests.compare import fit_reference_logistic, pairwise_auc, run_sql
from tests.made_up import DAY, HOUR, NOON, make_bar, make_event, pairs

NINE = list(FEATURE_COLUMNS)
KEY = list(PAIR_BAR_KEY)


def frame(df, sort_by=KEY) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(sort_by, kind="stable", ignore_index=True)
    )


def run_reference_query(name, data_dir, cutoff_date="2024-03-23") -> pd.DataFrame:
    return (
        run_sql(build_query(name).replace("2024-03-23", cutoff_date), data_dir)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


@pytest.fixture(scope="module")
def table(awkward_dir) -> pd.DataFrame:
    return run_reference_query("build_forecast_table", awkward_dir)


@pytest.fixture
def settings(tmp_path):
    return Settings(store_dir=str(tmp_path))


@pytest.fixture
def stored(spark, settings):
    return lambda name: JobRun(spark, "", settings).table(name)


def predict_reference_logistic(pdf: pd.DataFrame, columns=NINE) -> np.ndarray:
    train = pdf[pdf.split == "train"]
    return fit_reference_logistic(train[columns], train.label)(pdf[columns])


def tone_baseline_auc_threshold(test: pd.DataFrame, label_col: str = "label") -> float:
    """Return the test AUC below which a model clearly underperforms the tone-only baseline."""
    return (
        pairwise_auc(test[label_col], test.avg_tone) - 0.05 - 4 / math.sqrt(len(test))
    )


def assert_meets_tone_baseline(pdf: pd.DataFrame, label_col: str) -> None:
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]

    def log_loss(probability):
        return -np.log(1 - np.abs(train[label_col] - probability)).mean()

    assert pdf.probability.between(0, 1).all()
    assert log_loss(train.probability) < log_loss(train[label_col].mean())
    assert pairwise_auc(
        test[label_col], test.probability
    ) >= tone_baseline_auc_threshold(test, label_col)


def test_predicts_latest_hour_with_stored_model_and_scaler(
    spark, awkward_dir, table, settings, stored
):
    settings = replace(settings, model_name="logistic")
    train = table[table.split == "train"]
    hourly_features = run_reference_query("market_hour_features", awkward_dir)
    train_by_pair = hourly_features.merge(train[KEY]).groupby(list(PAIR_KEY))[NINE]
    latest = (
        hourly_features.drop_duplicates(list(PAIR_KEY), keep="last")
        .set_index(list(PAIR_KEY))
        .loc[train_by_pair.size().index]
    )
    stddevs = (train_by_pair.var(ddof=0) * train_by_pair.count()).div(
        train_by_pair.size(), axis=0
    ) ** 0.5
    scaled = (
        (latest[NINE] - train_by_pair.mean()) / stddevs.where(stddevs >= 1e-9)
    ).fillna(0)

    for _ in range(2):
        actual = frame(predictions.predict_next_direction(spark, awkward_dir, settings))
        assert list(actual.bar_time) == list(latest.bar_time)
        np.testing.assert_allclose(
            actual.probability,
            fit_reference_logistic(train[NINE], train.label)(scaled),
            atol=1e-7,
        )
    assert stored("models/logistic").manifest.number == 1


def test_first_prediction_computes_indicators_once(
    spark, small_dir, settings, monkeypatch
):
    calls = []
    with_indicators = market.with_indicators
    settings = replace(settings, model_name="logistic")
    monkeypatch.setattr(
        market,
        "with_indicators",
        lambda *args: calls.append(1) or with_indicators(*args),
    )
    first_result = frame(predictions.predict_next_direction(spark, small_dir, settings))
    assert len(calls) == 1 and len(first_result) > 0
    pd.testing.assert_frame_equal(
        first_result,
        frame(predictions.predict_next_direction(spark, small_dir, settings)),
    )


def test_approx_feature_auc_is_close_to_exact_auc(spark, awkward_dir, table):
    train = table[table.split == "train"]
    actual = frame(approx_feature_auc(spark, awkward_dir), "feature")
    exact_aucs = [pairwise_auc(train.label, train[name]) for name in sorted(NINE)]
    np.testing.assert_allclose(actual.auc_estimate, exact_aucs, atol=0.005)


def test_saved_tree_attributions_are_additive_and_ranked(spark, awkward_dir):
    attributions = frame(saved_models.explain_saved_trees(spark, awkward_dir))
    outputs = (
        run_reference_query("score_saved_trees", awkward_dir)
        .query("split == 'test'")
        .set_index(["family", *KEY])
        .model_output
    )
    by_row = attributions.groupby(["family", *KEY])
    np.testing.assert_allclose(
        by_row.attribution.sum() + by_row.base_value.first(),
        outputs.sort_index(),
        atol=1e-9,
    )

    group_cols = ["family", *PAIR_KEY, "feature"]
    expected_importance = (
        attributions.assign(attribution=attributions.attribution.abs())
        .groupby(group_cols)
        .attribution.mean()
    )
    importance = frame(saved_models.feature_importance(spark, awkward_dir), group_cols)
    np.testing.assert_allclose(importance.mean_abs_attribution, expected_importance)

    summary = frame(
        saved_models.attribution_summary(spark, awkward_dir),
        ["family", "feature", "value_band"],
    )
    by_band = attributions.groupby(
        ["family", "feature", attributions.feature_value.round().clip(-3, 3) + 0]
    ).attribution
    np.testing.assert_allclose(
        summary[["row_count", "mean_attribution"]],
        by_band.agg(["size", "mean"]),
        atol=1e-12,
    )
    global_importance = (
        attributions.attribution.abs()
        .groupby([attributions.family, attributions.feature])
        .mean()
    )
    ranks = summary.groupby(["family", "feature"]).importance_rank.max()
    np.testing.assert_array_equal(
        ranks, global_importance.groupby("family").rank(ascending=False)
    )


def test_saved_network_attributions_are_additive(spark, awkward_dir):
    key_cols = ["network_id", *KEY]
    scores = frame(
        saved_models.score_saved_networks(spark, awkward_dir), key_cols
    ).query("split == 'test'")
    by_row = frame(saved_models.explain_saved_networks(spark, awkward_dir)).groupby(
        key_cols
    )
    base_values = by_row.base_value.first()
    np.testing.assert_allclose(
        base_values,
        scores.groupby(key_cols[:3]).probability.transform("mean"),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        by_row.attribution.sum() + base_values, scores.probability, atol=1e-5
    )


def test_shuffled_split_is_exact_uniform_and_independent_of_other_pairs(
    spark, awkward_dir
):
    actual = frame(shuffled_split(spark, awkward_dir))
    is_test = actual.split == "test"
    by_pair = actual.groupby(list(PAIR_KEY))
    assert by_pair.size().min() >= 2
    assert (
        is_test.groupby([actual.country, actual.symbol]).sum()
        == np.ceil(by_pair.size() / 5)
    ).all()
    relative_positions = (by_pair.cumcount() + 0.5) / by_pair.split.transform("size")
    assert abs(relative_positions[is_test].mean() - 0.5) < 1.5 / math.sqrt(
        is_test.sum()
    )

    single_pair = frame(
        shuffled_split(
            spark, awkward_dir, Settings(pairs=(("ZA", "FLAT"),), task_rows=10)
        )
    )
    assert list(single_pair.split) == list(actual[actual.symbol == "FLAT"].split)


@pytest.mark.parametrize("job", [study.run_direction_study, study.run_network_study])
def test_study_produces_scores_metrics_and_attributions(
    spark, awkward_dir, settings, stored, job
):
    actual = frame(job(spark, awkward_dir, settings))
    assert_meets_tone_baseline(
        actual.merge(
            run_reference_query("build_training_table", awkward_dir).fillna(0)
        ),
        "target",
    )
    test = actual[actual.split == "test"]
    for _, pair_rows in test.groupby(list(PAIR_KEY)):
        assert set(pair_rows.accuracy) == {
            ((pair_rows.probability > 0.5) == pair_rows.target).mean()
        }
    pooled_metrics = stored("study/metrics").read().first()
    assert pooled_metrics["roc_auc"] == pytest.approx(
        pairwise_auc(test.target, test.probability)
    )
    assert stored("study/attributions").read().count() == 9 * len(test)
    assert stored("study/feature_ranking").read().count() == 9


@pytest.mark.parametrize(
    ("country", "bar_times", "message"),
    [
        ("ZB", [NOON], "No news"),
        ("ZA", [], "No price bars"),
        ("ZA", [NOON + HOUR], "share no hour"),
        ("ZA", [NOON, NOON + DAY], "two labelled hours"),
    ],
)
def test_study_reports_reason_for_early_exit(
    spark, make_tables, settings, stored, caplog, country, bar_times, message
):
    data_dir = make_tables(
        news_events=[make_event(1), make_event(2, NOON + DAY)],
        price_bars=[make_bar("A", bar_time, 10.0) for bar_time in bar_times],
        market_pairs=pairs((country, "A")),
    )
    result_df = study.run_direction_study(spark, data_dir, settings)
    assert result_df.isEmpty() and result_df.columns == [
        *KEY,
        "split",
        "target",
        "probability",
        *METRICS,
    ]
    assert (
        message in caplog.text
        and message in stored("reports/study_stopped").read().first().reason
    )
    assert not stored("study/model").exists()


def test_prediction_is_unchanged_by_table_rebuild_and_later_as_of(
    spark, small_dir, settings
):
    settings = replace(settings, model_name="logistic")
    first_result = frame(predictions.predict_next_direction(spark, small_dir, settings))
    later_as_of = settings.as_of + 14 * DAY
    build_forecast_table(spark, small_dir, replace(settings, as_of=later_as_of))
    second_result = frame(
        predictions.predict_next_direction(
            spark, small_dir, replace(settings, as_of=later_as_of)
        )
    )
    pd.testing.assert_frame_equal(first_result, second_result, rtol=1e-9)

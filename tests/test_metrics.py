"""Tests for exact metrics and approximate sketches against directly computed values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pressgauge.operators import metrics, sketches
from pressgauge.plans.news.entities import approx_frequent_entities
from pressgauge.plans.news.events import approx_country_coverage, approx_news_quantiles
from pressgauge.plans.statements import build_query
from tests.compare import pairwise_auc, run_sql, collect_sorted_tuples


def make_scores_df(spark, labels, probabilities):
    scores_table = pa.table(
        {"model": ["m"] * len(labels), "label": labels, "probability": probabilities}
    )
    return spark.createDataFrame(scores_table)


def test_classification_metrics_match_worked_example(spark):
    scores_df = make_scores_df(spark, [1, 0, 1, 0, 1], [0.9, 0.6, 0.6, 0.2, 0.5])
    metrics_row = (
        metrics.classification_metrics(scores_df, ["model"])
        .select(*metrics.CONFUSION_COLUMNS, *metrics.METRICS)
        .first()
    )
    assert tuple(metrics_row) == pytest.approx((2, 1, 1, 1, 0.6, 2 / 3, 2 / 3, 0.75))


def test_single_class_has_null_auc_and_zero_for_undefined_rates(spark):
    metrics_df = metrics.classification_metrics(
        make_scores_df(spark, [0, 0], [0.1, 0.5]), ["model"]
    )
    assert collect_sorted_tuples(metrics_df.select(*metrics.METRICS)) == [
        (1.0, 0.0, 0.0, None)
    ]


def test_auc_is_exact_across_score_buckets_and_ties(spark):
    rng = np.random.default_rng(0)
    probabilities = np.concatenate(
        [rng.random(1000), 0.5 + rng.normal(size=1000) * 1e-5, np.ones(200)]
    )
    labels = (rng.random(2200) < probabilities * 0.9).astype(int)
    auc = metrics.classification_metrics(
        make_scores_df(spark, labels, probabilities), ["model"]
    ).first()["roc_auc"]
    assert auc == pytest.approx(pairwise_auc(labels, probabilities), abs=1e-12)


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    sweep_df = metrics.threshold_sweep(
        make_scores_df(spark, [1] * 101, np.arange(101) / 100), ["model"]
    )
    assert dict(
        collect_sorted_tuples(sweep_df.select("threshold_percent", "true_pos"))
    ) == {percent: 100 - percent for percent in range(101)}


def test_feature_importance_ranks_by_magnitude_then_name(spark):
    attributions_pdf = pd.DataFrame(
        {
            "model": "m",
            "feature": ["b", "b", "a", "a", "c", "c"],
            "feature_value": [0.0, 1.0] * 3,
            "attribution": [1.0, -1.0, 1.0, 1.0, 0.0, 4.0],
        }
    )
    ranking_df = metrics.feature_importance(
        spark.createDataFrame(pa.table(attributions_pdf)), ["model"]
    )
    assert collect_sorted_tuples(
        ranking_df.select(
            "importance_rank", "feature", "mean_abs_attribution", "direction"
        )
    ) == [
        (1, "c", 2.0, pytest.approx(1.0)),
        (2, "a", 1.0, None),
        (3, "b", 1.0, pytest.approx(-1.0)),
    ]


def test_binned_auc_is_accurate_with_ties_outliers_and_class_imbalance(spark):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=20_000)
    labels = (signal + rng.normal(size=20_000) > 2.5).astype(int)
    features = {
        "plain": signal,
        "tied": signal.round().clip(0),
        "wild": np.sinh(9 * signal),
        "flat": 0 * signal,
    }
    df = spark.createDataFrame(pa.table({"label": labels, **features}))
    for name, positive_count, _, estimate in collect_sorted_tuples(
        sketches.approx_binned_auc(df, list(features), "label")
    ):
        assert positive_count == labels.sum()
        assert estimate == pytest.approx(
            pairwise_auc(labels, features[name]), abs=0.003
        )


def test_approx_country_coverage_is_close_to_exact_distinct_counts(spark, awkward_dir):
    events_pdf = (
        run_sql(build_query("country_events"), awkward_dir)
        .to_pandas()
        .replace("", None)
    )
    events_pdf = events_pdf.dropna(subset=["country", "added_time"])
    periods_pdf = pd.concat(
        events_pdf.assign(period=events_pdf.added_time.dt.strftime(fmt))
        for fmt in ("%F", "%Y-%m", "all")
    )
    group_keys = ["country", "period"]
    exact_counts = {
        "articles": periods_pdf.groupby(group_keys).sourceurl.nunique(),
        "actors": periods_pdf.melt(group_keys, ["actor1name", "actor2name"])
        .groupby(group_keys)
        .value.nunique(),
    }
    approx_pdf = (
        approx_country_coverage(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index(group_keys)
        .sort_index()
    )
    for name, counts in exact_counts.items():
        assert approx_pdf.index.equals(counts.index)
        np.testing.assert_allclose(approx_pdf[name], counts, rtol=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, awkward_dir):
    events_pdf = (
        run_sql(build_query("parsed_events"), awkward_dir)
        .to_pandas()
        .drop_duplicates("globaleventid")
    )
    measures_pdf = events_pdf.melt(
        "actiongeo_countrycode", ["avgtone", "goldsteinscale", "nummentions"]
    )
    measures_pdf = measures_pdf.replace("", None).dropna()
    groups = {
        key: group.to_numpy()
        for key, group in measures_pdf.groupby(
            ["actiongeo_countrycode", "variable"]
        ).value
    }
    quantile_rows = collect_sorted_tuples(approx_news_quantiles(spark, awkward_dir))
    assert len(quantile_rows) == 7 * len(groups)
    for country, measure, percent, count, estimate in quantile_rows:
        group = groups[country, measure]
        assert count == len(group) and estimate in group
        assert (group < estimate).sum() <= (percent + 1) / 100 * count + 1
        assert (group <= estimate).sum() >= (percent - 1) / 100 * count - 1


def test_approx_frequent_entities_are_within_error_bounds(spark, awkward_dir):
    exact = run_sql(build_query("entity_mention_counts"), awkward_dir).to_pandas()
    exact = (
        exact[exact.kind.isin(["person", "organization", "theme"])]
        .set_index(["kind", "name"])
        .mention_count
    )
    totals = exact.groupby("kind").transform("sum")
    approx_pdf = (
        approx_frequent_entities(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .set_index(["kind", "name"])
    )
    assert (
        set(exact[exact >= 0.002 * totals].index)
        <= set(approx_pdf.index)
        <= set(exact[exact >= 0.001 * totals].index)
    )
    assert (approx_pdf.total_mentions == totals[approx_pdf.index]).all()
    assert (
        (approx_pdf.mention_estimate - exact[approx_pdf.index]).abs()
        <= 0.001 * approx_pdf.total_mentions
    ).all()

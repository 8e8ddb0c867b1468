"""Test query plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pressgauge.models.attention import with_history
from pressgauge.operators import market, news, series, smoothing
from pressgauge.operators.hourly import hourly_measures
from pressgauge.operators.news import with_document_counts, extract_row_count
from pressgauge.plans.features.tables import market_hour_features
from pressgauge.plans.news import entities, events, extracts, interests
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.prices import baselines, indicators
from pressgauge.plans.run import JobRun
from pressgauge.plans.training.study import run_direction_study
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from tests.compare import assert_same_rows, iter_plan_nodes, collect_sorted_tuples
from tests.made_up import HOUR, NOON, make_bar, make_event, pairs


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the optimized plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(
            writer._df._jdf.queryExecution()
            .optimizedPlan()
            .treeString(True, False, 1000, False, False)
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def test_study_on_empty_store_prunes_annotation_text(spark, small_dir, written_plans):
    run_direction_study(spark, small_dir, Settings(model_name="logistic"))
    projections = [
        line
        for plan_text in written_plans
        for line in plan_text.splitlines()
        if "Relation [" not in line
    ]
    assert any("documentidentifier" in line for line in projections) and not any(
        "gcam" in line for line in projections
    )


def test_enrichment_parses_entity_lists_and_joins_wide_columns_once(
    spark, small_dir, written_plans
):
    extracts.enrich_country_news(spark, small_dir)
    parsing_plans = [
        plan_text
        for plan_text in written_plans
        if re.search(r"regexp\w+\(\S*v2persons", plan_text)
    ]
    assert len(parsing_plans) == 1 and "Join" not in parsing_plans[0]
    assert (
        sum(
            "Join" in plan_text and bool(re.search("Project .*gcam", plan_text))
            for plan_text in written_plans
        )
        == 1
    )


def test_enrichment_writes_summaries_once_with_zstd_compression(
    spark, make_tables, tmp_path, monkeypatch
):
    written_columns = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_columns.append(writer._df.columns)
        or original_write(writer, path),
    )
    data_dir = make_tables(news_events=[make_event(1)], market_pairs=pairs(("ZA", "A")))
    assert (
        extracts.enrich_country_news(
            spark, data_dir, Settings(store_dir=str(tmp_path))
        ).count()
        == 1
    )
    assert (
        sum(
            {"globaleventid", "combined"} <= set(columns) for columns in written_columns
        )
        == 1
    )
    assert {path.suffixes[-2] for path in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_hourly_measures_push_down_lookback_filter_and_prune_annotation_text(
    spark, small_dir, plan
):
    stages = NewsStages(JobRun(spark, small_dir, DEFAULT_SETTINGS))
    plan_text = plan(
        hourly_measures(
            with_document_counts(stages.articles(), stages.annotations()),
            extract_row_count(),
        )
    )
    assert "GreaterThanOrEqual(dateadded,20240111000000)" in plan_text
    assert "GreaterThanOrEqual(gkg_date,20240111000000)" in plan_text
    assert "GreaterThanOrEqual(ingested_at,2024-01-10T00:00)" in plan_text
    assert "In(actiongeo_countrycode, [" in plan_text
    assert "v2themes" not in plan_text and "actor1name" not in plan_text


def test_country_filter_falls_back_to_equivalent_join_above_limit(
    spark, small_dir, plan, monkeypatch
):
    stages = NewsStages(JobRun(spark, small_dir, DEFAULT_SETTINGS))
    filtered_df = stages.country_events().select("country", "globaleventid")
    monkeypatch.setattr(news, "MAX_LISTED_COUNTRIES", 1)
    joined_df = stages.country_events().select("country", "globaleventid")
    assert "Join" in plan(joined_df) and "Join" not in plan(filtered_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(filtered_df)


def test_bars_are_shuffled_once_when_pairs_exceed_broadcast_threshold(
    spark, small_dir, plan, monkeypatch
):
    monkeypatch.setattr(market, "MAX_KEY_LIST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan_text = plan(market_hour_features(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Expect one shuffle for the bars and one for the pairs.
    assert (
        "SortMergeJoin" in plan_text
        and len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        indicators.indicator_rsi,
        baselines.momentum_baseline_metrics,
        baselines.quantile_forecast_loss,
    ],
)
def test_price_jobs_shuffle_once_and_avoid_python_udfs(spark, small_dir, plan, job):
    plan_text = plan(job(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 1
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        extracts.long_event_summaries,
        extracts.country_extract_funnel,
        entities.entity_mention_counts,
        entities.top_entities_by_country,
        events.describe_events,
        events.approx_country_coverage,
    ],
)
def test_text_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, plan, job
):
    plan_text = plan(job(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )
    assert "gcam" not in plan_text


@pytest.mark.parametrize(
    "job", [extracts.hourly_news_series, interests.rank_news_by_interest]
)
def test_summary_jobs_prune_annotations_to_entity_lists(
    spark, small_dir, job, monkeypatch
):
    scan_schemas = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        nodes = iter_plan_nodes(writer._df._jdf.queryExecution().sparkPlan())
        scan_schemas.extend(
            node.requiredSchema().toDDL()
            for node in nodes
            if node.nodeName().startswith("Scan parquet")
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    job(spark, small_dir)
    assert sum("v2themes" in schema for schema in scan_schemas) == 1
    assert not re.search("gcam|extras|allnames|actor1name", " ".join(scan_schemas))


@pytest.mark.parametrize(
    "job", [indicators.bar_returns, indicators.indicator_rsi, market_hour_features]
)
def test_short_series_shuffle_once_despite_skewed_symbol(
    spark, make_tables, job, monkeypatch
):
    hours = [NOON + hour * HOUR for hour in range(60)]
    lengths = {"LONG": 60, "SHORT": 20, "SHORTER": 5}
    data_dir = make_tables(
        news_events=[make_event(event_id, time) for event_id, time in enumerate(hours)],
        price_bars=[
            make_bar(symbol, hours[n], 10.0 + n % 7)
            for symbol, length in lengths.items()
            for n in range(length)
        ],
        market_pairs=pairs(*(("ZA", symbol) for symbol in lengths)),
    )
    expected = job(spark, data_dir).toArrow()
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in (series, smoothing):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    routed_df = job(spark, data_dir, Settings(task_rows=25))
    union = next(
        node
        for node in iter_plan_nodes(routed_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Union"
    )
    assert (
        sum(
            node.nodeName() == "Exchange"
            for node in iter_plan_nodes(union.children().head())
        )
        == 1
    )
    assert {
        symbol
        for df in materialized_dfs
        for (symbol,) in collect_sorted_tuples(df.select("symbol"))
    } == {"LONG"}
    assert_same_rows(routed_df.toArrow(), expected, tolerance=1e-12)


def test_with_history_does_not_materialize_short_series(spark, monkeypatch):
    columns = (
        "if(id < 60, 'LONG', 'SHORT') AS symbol",
        "id AS bar_time",
        "sin(id) AS tone",
        "cos(id) AS bar_return",
    )
    input_df = spark.range(75).selectExpr(*columns)
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def collect_histories(task_rows: int) -> list[tuple]:
        series_plan = series.Series.measure(
            input_df, ["symbol"], ["bar_time"], task_rows
        )
        return collect_sorted_tuples(
            with_history(input_df, series_plan, ["tone"], scale=1.0, length=4)
        )

    monkeypatch.setattr(series, "materialize", spy_materialize)
    assert collect_histories(task_rows=25) == collect_histories(task_rows=100)
    assert {
        symbol
        for df in materialized_dfs
        for (symbol,) in collect_sorted_tuples(df.select("symbol"))
    } == {"LONG"}

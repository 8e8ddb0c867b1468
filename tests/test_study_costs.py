"""Tests for data movement during study training and reporting, using synthetic rows."""

from pressgauge.columns import FEATURE_COLUMNS, PAIR_BAR_KEY
from pressgauge.plans.training import study
from pressgauge.settings import Settings
from tests.compare import iter_plan_nodes, collect_sorted_tuples


def test_intraday_study_preserves_null_features_without_row_level_joins(
    spark, tmp_path, monkeypatch
):
    key_exprs = (
        "'ZA' AS country",
        "string(id % 3) AS symbol",
        "timestamp_ntz'2024-01-01' + id * INTERVAL 1 HOUR AS bar_time",
    )
    feature_exprs = (
        f"if(id % 3 = {index % 4}, NULL, double(id % 7)) AS {name}"
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    other_exprs = (
        "sin(id) AS bar_return",
        "int(sin(id) > 0) AS target",
        "if(id % 5 = 0, 'test', 'train') AS split",
    )
    scaled_df = spark.range(90).selectExpr(*key_exprs, *feature_exprs, *other_exprs)
    monkeypatch.setattr(study, "_study_rows", lambda _: scaled_df)

    result_df = study.run_intraday_study(
        spark, "", Settings(store_dir=str(tmp_path), model_name="logistic")
    )
    columns = [*PAIR_BAR_KEY, *FEATURE_COLUMNS, "bar_return", "split", "target"]
    assert result_df.columns[: len(columns)] == columns
    assert collect_sorted_tuples(result_df.select(columns)) == collect_sorted_tuples(
        scaled_df.select(columns)
    )
    joins = [
        node
        for node in iter_plan_nodes(result_df._jdf.queryExecution().executedPlan())
        if "Join" in node.nodeName()
    ]
    assert joins and not any("bar_time" in join.leftKeys().toString() for join in joins)

"""Tests for the command-line interface."""

import pytest

from pressgauge.cli import main
from pressgauge.session import (
    INITIAL_PARTITIONS_SETTING,
    MAX_PARTITIONS,
    configure_shuffle_partitions,
)
from pressgauge.sources.readers import get_input_bytes
from tests.compare import collect_sorted_tuples
from tests.made_up import DAY, NOON, make_bar, make_event


def test_cli_options_are_passed_to_job(spark, make_tables, tmp_path):
    data_dir = make_tables(
        news_events=[make_event(day, NOON + day * DAY) for day in range(4)],
        price_bars=[make_bar("A=X", NOON + day * DAY, 10.0 - day) for day in range(4)],
    )
    options = [
        "--pair",
        "ZA=A=X",
        "--as-of",
        "2024-02-05T13:00+01:00",
        "--lookback-hours",
        "48",
    ]
    assert (
        main(
            [
                "label_market_hours",
                str(data_dir),
                *options,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("symbol", "bar_time")
    ) == [("A=X", NOON + 3 * DAY)]


def test_study_without_data_logs_reason_and_exits_zero(spark, make_tables, caplog):
    assert main(["run_direction_study", str(make_tables())]) == 0
    assert "No news was found" in caplog.text


def test_missing_table_error_includes_table_name(spark, tmp_path, caplog):
    assert main(["bar_returns", str(tmp_path)]) == 1
    assert "price_bars was not found" in caplog.text


@pytest.mark.parametrize(
    "option", [["--model", "guess"], ["--location", "guess=/anywhere"]]
)
def test_unknown_model_or_table_is_usage_error(capsys, option):
    with pytest.raises(SystemExit):
        main(["run_direction_study", "nowhere", *option])
    assert "'guess'" in capsys.readouterr().err


def test_input_bytes_are_measured_unless_any_input_is_catalog_table(spark, small_dir):
    events_path = small_dir / "news_events.parquet"
    assert (
        get_input_bytes(spark, [str(events_path), str(small_dir / "absent")])
        == events_path.stat().st_size
    )
    assert get_input_bytes(spark, [str(events_path), "table:bars"]) is None


@pytest.mark.parametrize(
    ("size", "partitions"), [(2**40, 8192), (2**50, MAX_PARTITIONS)]
)
def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, size, partitions
):
    configure_shuffle_partitions(spark, size)
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        configure_shuffle_partitions(spark, size)
        assert spark.conf.get(INITIAL_PARTITIONS_SETTING) == str(partitions)
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_SETTING)
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

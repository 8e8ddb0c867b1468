"""Tests for connector-based sources: predicate pushdown, returned rows and failure handling."""

import json
from dataclasses import replace

import pyarrow.feather as feather
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from pressgauge.cli import main
from pressgauge.operators import requests
from pressgauge.plans.features.tables import label_market_hours
from pressgauge.plans.ingest.imports import (
    STUDY_SOURCES,
    WarehouseRequestError,
    import_study_sources,
)
from pressgauge.plans.run import JobRun
from pressgauge.plans.statements import build_query
from pressgauge.settings import Settings
from pressgauge.sources.connections import Connection
from pressgauge.sources.readers import read_table
from pressgauge.sources.tables import read_stored_table
from tests.compare import (
    assert_same_rows,
    sum_plan_metric,
    run_sql,
    collect_sorted_tuples,
)
from tests.made_up import DAY, NOON, make_bar, make_event, pairs


def make_arrow_connection(path, **options) -> Connection:
    return Connection("arrow", {"uri": str(path), **options})


@pytest.mark.parametrize(
    ("condition", "is_passed_on"),
    [
        (
            "symbol IN ('GAPS', 'FLAT') AND bar_time >= timestamp_ntz'2024-03-10 02:30' AND volume < 100",
            True,
        ),
        ("volume NOT IN (0, 100) AND NOT exchange_zone <=> 'UTC'", True),
        ("NOT volume <=> 100 AND close_price IS NULL", True),
        ("symbol = '~ beyond all others'", True),
        ("close_price > 11 AND (symbol = 'GAPS' OR volume = 0)", False),
    ],
)
def test_arrow_source_matches_parquet_and_pushes_down_supported_filters(
    spark, awkward_dir, condition, is_passed_on
):
    path = awkward_dir / "price_bars.parquet"
    result_df = make_arrow_connection(path).request(
        spark, "price_bars", [expr(condition)]
    )
    rows = collect_sorted_tuples(result_df)
    assert repr(rows) == repr(
        collect_sorted_tuples(
            read_table(spark, "price_bars", str(path)).filter(condition)
        )
    )
    assert (
        sum_plan_metric(result_df, "BatchScan", "numOutputRows", "symbol") == len(rows)
    ) == is_passed_on


def test_arrow_source_creates_one_partition_per_unpruned_row_group(
    spark, small_dir, tmp_path
):
    documents = pq.read_table(small_dir / "documents.parquet").sort_by("doc_id")
    pq.write_table(documents, tmp_path / "sorted.parquet", row_group_size=20)
    result_df = make_arrow_connection(tmp_path / "sorted.parquet").request(
        spark, "documents", [col("doc_id").between(30, 69)]
    )
    assert result_df.rdd.getNumPartitions() == 3 and result_df.count() == 40


@pytest.mark.parametrize("takes_or", [False, True])
def test_event_matching_multiple_country_codes_is_fetched_once(
    spark, make_tables, takes_or
):
    codes = (None, "ZA", "ZB", "za")
    code_triples = [
        (first, second, third) for first in codes for second in codes for third in codes
    ]
    events = [
        make_event(n, NOON, c, actor1geo_countrycode=a, actor2geo_countrycode=b)
        for n, (a, b, c) in enumerate(code_triples)
    ]
    data_dir = make_tables(
        news_events=[*events, events[1], make_event(99, NOON - 99 * DAY)]
    )
    path = f"{data_dir}/news_events.parquet"
    connection = (
        Connection("parquet", {"path": path}, takes_or=True)
        if takes_or
        else make_arrow_connection(path)
    )
    run = JobRun(
        spark, data_dir, Settings(pairs=(("ZA", "A"), ("ZA", "B"), ("ZB", "A")))
    )
    result_df = run.request_news(connection, "news_events", run.settings.lookback)
    expected_ids = [
        1,
        *(
            n
            for n, event_codes in enumerate(code_triples)
            if {"ZA", "ZB"} & set(event_codes)
        ),
    ]
    assert sorted(result_df.toArrow()["globaleventid"].to_pylist()) == expected_ids
    assert takes_or or sum_plan_metric(
        result_df, "BatchScan", "numOutputRows", "globaleventid"
    ) == len(expected_ids)


def test_long_symbol_list_falls_back_to_range_filter(spark, make_tables, monkeypatch):
    monkeypatch.setattr(requests, "MAX_LISTED_SYMBOLS", 1)
    data_dir = make_tables(
        price_bars=[make_bar(symbol, NOON, 1.0) for symbol in "ABCDE"]
    )
    run = JobRun(
        spark, data_dir, Settings(pairs=(("ZA", "B"), ("ZB", "B"), ("ZA", "D")))
    )
    result_df = run.request_bars(
        make_arrow_connection(data_dir / "price_bars.parquet"), lit(True)
    )
    assert [row[0] for row in collect_sorted_tuples(result_df)] == ["B", "D"]
    assert sum_plan_metric(result_df, "BatchScan", "numOutputRows", "symbol") == 3


def test_study_runs_on_connections_and_reads_each_once(spark, small_dir, monkeypatch):
    connector_read_flags = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        connector_read_flags.append(
            "RelationV2" in writer._df._jdf.queryExecution().analyzed().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    settings = Settings(
        locations={
            table: make_arrow_connection(small_dir / f"{table}.parquet")
            for table in STUDY_SOURCES
        }
    )
    result_df = label_market_hours(spark, small_dir, settings)
    assert_same_rows(
        result_df.toArrow(), run_sql(build_query("label_market_hours"), small_dir)
    )
    assert sum(connector_read_flags) == 3


def test_failed_request_leaves_previous_import_usable(spark, make_tables, tmp_path):
    data_dir = make_tables(
        news_events=[make_event(1), make_event(2, NOON + DAY)],
        price_bars=[make_bar("A", NOON, 10.0), make_bar("A", NOON + DAY, 11.0)],
        market_pairs=pairs(("ZA", "A")),
    )
    settings = Settings(store_dir=str(tmp_path))
    import_study_sources(spark, data_dir, settings)
    # Dummy password, not a real credential.
    unreachable_conn = make_arrow_connection(
        tmp_path / "nowhere", password="made-up-password"
    )
    with pytest.raises(WarehouseRequestError, match="price_bars"):
        import_study_sources(
            spark,
            make_tables(),
            replace(settings, locations={"price_bars": unreachable_conn}),
        )
    ((source, error),) = collect_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/reports/failed_requests")
    )
    assert (
        source == "price_bars"
        and "made-up-password" not in f"{error} {unreachable_conn} {unreachable_conn!r}"
    )

    imported_settings = Settings(
        locations={table: f"{tmp_path}/imported/{table}" for table in STUDY_SOURCES}
    )
    assert collect_sorted_tuples(
        label_market_hours(spark, data_dir, imported_settings).select(
            "bar_time", "target"
        )
    ) == [(NOON + DAY, 1)]


def test_cli_reads_feather_file_through_connection(spark, make_tables, tmp_path):
    data_dir = make_tables(
        price_bars=[make_bar("A", NOON, 10.0), make_bar("A", NOON + DAY, 5.0)]
    )
    feather.write_feather(
        pq.read_table(data_dir / "price_bars.parquet"), tmp_path / "bars.feather"
    )
    options = {"uri": f"{tmp_path}/bars.feather", "format": "feather"}
    (tmp_path / "bars.json").write_text(
        json.dumps({"connector": "arrow", "options": options})
    )
    cli_args = [
        "--connect",
        f"price_bars={tmp_path}/bars.json",
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["bar_returns", str(tmp_path), *cli_args]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("bar_return")
    ) == [(-0.5,), (None,)]

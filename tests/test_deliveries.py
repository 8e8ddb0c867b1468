"""Tests for schema evolution across deliveries and input files."""

import math

import pyarrow.parquet as pq
import pytest

from pressgauge.plans.ingest.imports import load_event_deliveries
from pressgauge.plans.news.events import describe_events
from pressgauge.settings import Settings
from pressgauge.sources.deliveries import DeliveryPartitionedTable
from pressgauge.sources.evolution import MissingColumnError, SchemaError
from pressgauge.sources.files import Folder
from pressgauge.sources.readers import read_table
from pressgauge.sources.schemas import SCHEMAS
from pressgauge.sources.tables import read_stored_table
from tests.compare import collect_sorted_tuples
from tests.made_up import make_event

DELIVERIES = {
    1: "VALUES (1), (1) t(doc_id)",
    2: "VALUES ('', 2, 0, 'x'), (' ', 3, NULL, NULL) t(TEXT, Doc_Id, Stars, `A.b`)",
    3: "VALUES (4L, 'four', '007', double('NaN')) t(doc_id, text, code, weight)",
}


@pytest.fixture
def delivered(spark, tmp_path):
    return lambda: DeliveryPartitionedTable(
        Folder(spark, str(tmp_path)),
        "documents",
        {"text": "none", "stars": 3, "code": "?"},
    )


@pytest.fixture
def events(make_tables):
    return lambda *rows: pq.read_table(
        make_tables(news_events=list(rows)) / "news_events.parquet"
    )


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2, 3, 1)])
def test_schemas_are_merged_and_defaults_filled_in_any_load_order(
    spark, delivered, order
):
    for delivery_no in order:
        delivered().load(delivery_no, spark.sql(DELIVERIES[delivery_no]))
    result_df = delivered().read()
    assert result_df.columns == [
        "delivery_no",
        "doc_id",
        "text",
        "a.b",
        "code",
        "stars",
        "weight",
    ]
    assert collect_sorted_tuples(result_df) == [
        (1, 1, "none", None, "?", 3, None),
        (1, 1, "none", None, "?", 3, None),
        (2, 2, "none", "x", "?", 0, None),
        (2, 3, " ", None, "?", 3, None),
        (3, 4, "four", None, "007", 3, None),
    ]


def test_incompatible_delivery_raises_descriptive_error_and_leaves_table_unchanged(
    spark, delivered
):
    delivered().load(2, spark.sql(DELIVERIES[2]))
    rows_before = collect_sorted_tuples(delivered().read())
    invalid_queries = {
        "doc_id": "SELECT 'a' AS text",
        "stars": "SELECT 1 AS doc_id, 'many' AS stars",
        "text": "SELECT 1 AS doc_id, 'a' AS text, 'b' AS TEXT",
        "delivery_no": "SELECT 1 AS doc_id, 9 AS delivery_no",
        "wrong kind.*doc_id": "SELECT array(1) AS doc_id",
        "'one'": "SELECT 'one' AS doc_id",
    }
    for error_pattern, query in invalid_queries.items():
        with pytest.raises(SchemaError, match=error_pattern):
            delivered().load(2, spark.sql(query))
    assert collect_sorted_tuples(delivered().read()) == rows_before


def test_job_loads_valid_deliveries_and_reports_rejected_ones(spark, events, tmp_path):
    (delivery_dir := tmp_path / "inbox" / "2").mkdir(parents=True)
    pq.write_table(
        events(make_event(1)).drop_columns("avgtone"), delivery_dir.parent / "1.parquet"
    )
    pq.write_table(
        events(make_event(2, eventrootcode="04")).drop_columns("isrootevent"),
        delivery_dir / "a.parquet",
    )
    pq.write_table(
        events(make_event(3, avgtone=math.inf)).append_column("Desk", [["night"]]),
        delivery_dir / "b.parquet",
    )
    result_df = load_event_deliveries(
        spark, delivery_dir.parent, Settings(store_dir=f"{tmp_path}/store")
    )
    expected = [(2, 2, "04", -3.0, None), (2, 3, "unknown", None, "night")]
    assert (
        collect_sorted_tuples(
            result_df.select(
                "delivery_no", "globaleventid", "eventrootcode", "avgtone", "desk"
            )
        )
        == expected
    )
    rejected_df = read_stored_table(
        spark, f"{tmp_path}/store/reports/refused_deliveries"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (1, "news_events lacks the required column(s): avgtone")
    ]
    assert (
        read_table(spark, "news_events", f"{tmp_path}/store/delivered_events").count()
        == 2
    )


def test_empty_input_directory_returns_empty_table(spark, tmp_path):
    result_df = load_event_deliveries(spark, tmp_path)
    assert (
        result_df.columns == ["delivery_no", *SCHEMAS["news_events"]]
        and result_df.isEmpty()
    )


def test_job_reads_files_with_missing_optional_columns(spark, events, tmp_path):
    (table_dir := tmp_path / "news_events.parquet").mkdir()
    pq.write_table(
        events(make_event(1)).drop_columns(["actor1name", "quadclass"]),
        table_dir / "0.parquet",
    )
    pq.write_table(
        events(make_event(2, actor1name="A"), make_event(3, actor1name="")),
        table_dir / "1.parquet",
    )
    with pytest.raises(MissingColumnError, match="quadclass$"):
        describe_events(
            spark, tmp_path, Settings(optional_columns={"actor1name": None})
        )
    result_df = describe_events(
        spark,
        tmp_path,
        Settings(optional_columns={"actor1name": "nobody", "quadclass": 4}),
    )
    assert collect_sorted_tuples(
        result_df.select("globaleventid", "actor1", "class_label")
    ) == [
        (1, "nobody", "Material Conflict"),
        (2, "A", "Verbal Cooperation"),
        (3, "nobody", "Verbal Cooperation"),
    ]


def test_missing_optional_csv_column_uses_default(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("DOC_ID\n7\n")
    assert collect_sorted_tuples(
        read_table(spark, "documents", f"{tmp_path}/ids.csv", "csv", {"text": "none"})
    ) == [(7, "none")]

"""Test stored tables, landing tables and source readers."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from pressgauge.operators.news import Lookback
from pressgauge.sources import landing
from pressgauge.sources.evolution import MissingColumnError
from pressgauge.sources.files import (
    Folder,
    materialize,
    get_shared_folder,
    scratch_scope,
)
from pressgauge.sources.landing import LandingTable
from pressgauge.sources.readers import FORMAT_OPTIONS, read_table
from pressgauge.sources.sizing import collect_bounded
from pressgauge.sources.tables import Table
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import DAY, NOON, make_event


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def read_events(spark, data_dir):
    return read_table(spark, "news_events", f"{data_dir}/news_events.parquet")


def test_failed_write_preserves_previous_contents(spark, folder):
    Table(folder).replace(spark.range(2), label="first")
    with pytest.raises(PySparkException):
        Table(folder).replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id")
        )
    Table(folder).stage(spark.range(5))
    assert collect_sorted_tuples(Table(folder).read()) == [(0,), (1,)]
    assert Table(folder).notes == {"label": "first"}
    assert len(Table(folder).unused_folders()) == 2


def test_replace_partitions_preserves_others_and_lists_replaced_as_unused(
    spark, folder
):
    Table(folder).replace_partitions(
        spark.sql("VALUES ('a', 1), ('b', 2), ('c', 3) t(text, n)"), ["n"], [1, 2, 3]
    )
    Table(folder).replace_partitions(
        spark.sql("VALUES ('new', 2) t(text, n)"), ["n"], [2, 3]
    )
    assert collect_sorted_tuples(Table(folder).read()) == [("a", 1), ("new", 2)]
    assert [path[-4:] for path in Table(folder).unused_folders()] == ["/n=2", "/n=3"]


def test_concurrent_write_conflict_raises(spark, folder):
    stale_table = Table(folder)
    assert not stale_table.exists()
    Table(folder).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_table.replace(spark.range(2))


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3 and not any(
        Folder(spark, file).exists() for file in scoped_files
    )


def test_materialize_writes_to_session_shared_folder(spark):
    assert all(
        get_shared_folder(spark).path in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 days"):
        collect_bounded(spark.range(4), 3, "days")


def test_landing_rerun_overwrites_only_changed_day(spark, folder, make_tables):
    events = [
        make_event(1),
        make_event(2, dateadded=20240230000000),
        make_event(3, NOON + DAY),
        make_event(4, NOON + DAY, dateadded=7),
    ]
    feed_df = read_events(spark, make_tables(news_events=events))
    assert len(LandingTable(folder).land(feed_df, "dateadded", days_per_commit=1)) == 2
    assert LandingTable(folder).land(feed_df, "dateadded") == []
    assert LandingTable(folder).land(feed_df, "dateadded", reload=[NOON.date()]) == [
        NOON.date()
    ]
    quarantined_df = LandingTable(folder).quarantine().select("globaleventid", "reason")
    assert collect_sorted_tuples(quarantined_df) == [
        (2, "impossible_time"),
        (4, "not_14_digits"),
    ]

    corrected_df = read_events(spark, make_tables(news_events=[make_event(5)]))
    assert LandingTable(folder).land(corrected_df, "dateadded") == [NOON.date()]
    assert collect_sorted_tuples(
        LandingTable(folder).landed().select("globaleventid")
    ) == [(3,), (5,)]
    assert collect_sorted_tuples(
        LandingTable(folder).quarantine().select("globaleventid")
    ) == [(4,)]


def test_landing_detects_correction_with_unchanged_row_count(
    spark, folder, make_tables
):
    for actor_column in ("actor1name", "actor2name"):
        feed_df = read_events(
            spark,
            make_tables(
                news_events=[
                    make_event(1, **{actor_column: "X"}),
                    make_event(2, NOON + DAY),
                ]
            ),
        )
        loaded_days = LandingTable(folder).land(feed_df, "dateadded")
    assert loaded_days == [NOON.date()]
    assert_same_rows(
        LandingTable(folder).landed().drop("ingest_date").toArrow(), feed_df.toArrow()
    )


def test_landing_large_day_in_slices_preserves_duplicate_rows(
    spark, folder, make_tables, monkeypatch
):
    monkeypatch.setattr(landing, "DAY_SLICE_ROWS", 10)
    feed_df = read_events(
        spark,
        make_tables(news_events=[make_event(1)] * 100 + [make_event(2, NOON + DAY)]),
    ).repartition(10)
    LandingTable(folder).land(feed_df, "dateadded")
    assert_same_rows(
        LandingTable(folder).landed().drop("ingest_date").toArrow(), feed_df.toArrow()
    )


def test_lookback_prunes_landing_table_partitions(spark, folder, make_tables):
    feed_df = read_events(
        spark, make_tables(news_events=[make_event(1), make_event(2, NOON + 9 * DAY)])
    )
    LandingTable(folder).land(feed_df, "dateadded")
    recent_df = Lookback(NOON + 10 * DAY, hours=48).select(
        read_table(spark, "news_events", folder.path), "dateadded"
    )
    assert_same_rows(recent_df.toArrow(), feed_df.filter("globaleventid = 2").toArrow())
    scan = recent_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert f">= {date(2024, 2, 9)}" in scan.partitionFilters().toString()


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(spark, small_dir, tmp_path, file_format):
    docs_df = read_table(spark, "news_docs", f"{small_dir}/news_docs.parquet")
    writer = docs_df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.format(file_format).options(**FORMAT_OPTIONS.get(file_format, {})).save(
        f"{tmp_path}/docs"
    )
    assert_same_rows(
        read_table(spark, "news_docs", f"{tmp_path}/docs", file_format).toArrow(),
        docs_df.toArrow(),
    )


def test_catalog_table_is_cast_to_declared_schema(spark):
    spark.sql("SELECT 'text' AS Text, 1 AS DOC_ID, 2 AS other").createOrReplaceTempView(
        "notes"
    )
    assert read_table(spark, "documents", "table:notes").dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
    ]


def test_missing_column_error_includes_column_name(spark, small_dir, tmp_path):
    read_events(spark, small_dir).drop("avgtone").write.parquet(
        f"{tmp_path}/news_events.parquet"
    )
    with pytest.raises(MissingColumnError, match="avgtone"):
        read_events(spark, tmp_path)

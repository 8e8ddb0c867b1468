"""Tests for upserts and deletes on keyed tables, using a dict as the reference model."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from pressgauge.sources import merging
from pressgauge.sources.files import Folder
from pressgauge.sources.merging import KeyedTable, Layout
from pressgauge.sources.tables import read_stored_table
from tests.compare import collect_sorted_tuples


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda layout=Layout.by_hash("id"): KeyedTable(
        Folder(spark, str(tmp_path)), ["id"], layout
    )


@pytest.mark.parametrize(
    "part_bytes", [merging.PART_BYTES, 1_000], ids=["one partition", "many"]
)
def test_upserts_and_deletes_store_current_rows_as_plain_parquet(
    spark, tmp_path, reopen, monkeypatch, part_bytes
):
    monkeypatch.setattr(merging, "PART_BYTES", part_bytes)
    rng, expected = random.Random(0), {}
    for batch_size in (2, 25, 0, 31, 12):
        changes = {
            key: rng.choice((-1, 1, 2, None))
            for key in rng.sample([None, *range(30)], batch_size)
        }
        reopen().upsert(
            spark.createDataFrame(list(changes.items()), "id int, n int"),
            delete_if=col("n") < 0,
        )
        expected = {key: n for key, n in (expected | changes).items() if n != -1}
        assert collect_sorted_tuples(read_stored_table(spark, str(tmp_path))) == sorted(
            expected.items(), key=repr
        )
    assert collect_sorted_tuples(
        spark.read.parquet(*reopen().read().inputFiles())
    ) == sorted(expected.items(), key=repr)
    matched_df = reopen().read(
        matching=spark.sql("VALUES (1), (2), (3), (NULL), (99) t(id)")
    )
    assert dict(collect_sorted_tuples(matched_df)) == {
        key: n for key, n in expected.items() if key in (1, 2, 3, None)
    }


def test_deleting_all_rows_leaves_empty_table(spark, reopen):
    for delete_if in (None, lit(True)):
        reopen().upsert(spark.range(3), delete_if)
    assert collect_sorted_tuples(reopen().read()) == [] and reopen().read().columns == [
        "id"
    ]


def test_upsert_is_idempotent_per_batch_id(spark, reopen):
    for batch_id, start in [(0, 0), (1, 10), (1, 20)]:
        reopen().upsert(spark.range(start, start + 1), batch_id=batch_id)
    assert collect_sorted_tuples(reopen().read()) == [(0,), (10,)]


def test_failed_upsert_leaves_table_unchanged(spark, reopen):
    reopen().upsert(spark.range(2))
    with pytest.raises(PySparkException):
        reopen().upsert(
            spark.range(9), delete_if=expr("IF(id < 8, false, raise_error('stop'))")
        )
    assert collect_sorted_tuples(reopen().read()) == [(0,), (1,)]


def test_partition_count_scales_with_size_and_single_change_rewrites_one_partition(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(merging, "PART_BYTES", 10_000)
    reopen().upsert(spark.range(0, 10, 1, 1))
    assert reopen().parts == 1
    reopen().upsert(spark.range(50_000))
    reopen().upsert(spark.range(1))
    folders_before = set(reopen().manifest.folders)
    reopen().upsert(spark.range(7, 8), delete_if=lit(True))
    assert (
        len(folders_before) >= 16
        and len(folders_before - set(reopen().manifest.folders)) == 1
    )
    assert (
        reopen().read().count() == 49_999
        and reopen().read_parts(like=spark.range(1)).count() < 4_000
    )


def test_day_partitioned_merge_reads_only_matching_partitions(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(merging, "PART_BYTES", 1)
    daily_df = spark.sql(
        "SELECT id, make_timestamp_ntz(2024, 2, int(id), 0, 0, 0) AS time, -id AS n FROM range(1, 9)"
    )
    table = reopen(Layout.by_day("time"))
    table.upsert(daily_df)
    result_df = table.with_stored(daily_df.filter("id > 6"))
    assert len(result_df.inputFiles()) == 2 and collect_sorted_tuples(
        result_df.select("id", "stored.n")
    ) == [(7, -7), (8, -8)]


def test_upsert_shuffles_existing_rows_once(spark, reopen, monkeypatch, capsys):
    reopen().upsert(spark.range(100))
    original_stage = KeyedTable.stage
    monkeypatch.setattr(
        KeyedTable,
        "stage",
        lambda table, df, by: df.explain() or original_stage(table, df, by),
    )
    reopen().upsert(spark.range(90, 110))
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "Join" not in plan
        and reopen().read().count() == 110
    )


def test_conditional_delete_preserves_other_rows_and_metadata(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(merging, "PART_BYTES", 1_000)
    reopen().upsert(spark.range(50).selectExpr("nullif(id, 0) AS id"), loads=["first"])
    for _ in range(2):
        reopen().delete(col("id") > 2)
    assert reopen().parts > 1 and reopen().notes["loads"] == ["first"]
    assert collect_sorted_tuples(reopen().read()) == [(1,), (2,), (None,)]

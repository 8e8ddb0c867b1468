"""Tests that the cost of using the bucketed vector store scales with batch size, not store size."""

import pytest
from pyspark.sql.functions import col

from pressgauge.models.embedders import HashingEmbedder
from pressgauge.operators.embedding import EmbeddingRunStats, EmbeddingStore, text_key
from pressgauge.sources import buckets
from pressgauge.sources.files import Folder
from tests.compare import sum_plan_metric, collect_sorted_tuples

STORED_ROW_COUNT = 20_000


def texts(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id", "concat('text ', id) AS summary")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    populated_store = EmbeddingStore(
        Folder(spark, f"{tmp_path_factory.mktemp('store')}/it's here"),
        HashingEmbedder(),
    )
    populated_store.add_missing(
        texts(spark, 0, STORED_ROW_COUNT), "summary", min_commits=4
    )
    return populated_store


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "max_listed", [buckets.MAX_LISTED_KEYS, 0], ids=["by filter", "by join"]
)
def test_attach_shuffles_only_matching_vectors(spark, store, monkeypatch, max_listed):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", max_listed)
    batch_df = texts(spark, -10, STORED_ROW_COUNT // 100).union(
        spark.sql("VALUES (1L, 'text 1'), (0L, NULL)")
    )
    result_df = store.attach(batch_df, "summary")
    expected_df = batch_df.join(
        store.read(), col("summary") == col("text"), "left"
    ).select("id", "summary", "embedding")
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert (
        sum_plan_metric(result_df, "Exchange", "shuffleRecordsWritten", "embedding")
        == STORED_ROW_COUNT // 100
    )


def test_bucketed_side_of_join_has_no_exchange_or_sort(spark, store):
    keys_df = texts(spark, 0, 5_000).select(text_key(col("summary")).alias("text_key"))
    matched_df = store.table.matching(keys_df, 5_000)
    assert matched_df.toArrow().num_rows == 5_000
    assert (
        sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten", "text_key")
        == 5_000
    )
    assert "Sort" not in matched_df._jdf.queryExecution().executedPlan().toString()


def test_small_key_lookup_scans_only_matching_row_groups(spark, store):
    # The missing keys hash to every bucket, so only the Bloom filters can prune files.
    matched_df = store.table.matching(
        texts(spark, -100, 1).select(text_key(col("summary")).alias("text_key")), 101
    )
    assert matched_df.toArrow()["text"].to_pylist() == ["text 0"]
    assert sum_plan_metric(
        matched_df, "Scan", "numOutputRows", "embedding"
    ) < 1.2 * STORED_ROW_COUNT / (4 * store.table.buckets)


def test_store_leaves_no_tables_in_catalog(spark, store):
    assert store.read().count() == STORED_ROW_COUNT
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("pressgauge")
    ]


def test_bucket_count_grows_with_store_and_rewrite_compacts_to_one_file_per_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    store = EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder())
    store.add_missing(texts(spark, 0, 50), "summary")
    first_run_rows = collect_sorted_tuples(store.read())
    assert store.table.buckets == 8
    assert store.add_missing(texts(spark, 40, 300), "summary") == EmbeddingRunStats(
        2, embedded=250, skipped=10, failed=0
    )
    store.table.rewrite()
    assert store.table.buckets == len(store.read().inputFiles()) == 32
    assert (
        store.read().count() == 300
        and collect_sorted_tuples(store.read().filter("run_no = 1")) == first_run_rows
    )


def test_small_batch_scans_vectors_only_in_matching_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", 0)
    store = EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder())
    store.add_missing(texts(spark, 0, 8_000), "summary", min_commits=4)
    # Simulate a typical daily batch: new texts plus one stored by an earlier run.
    vectors_df = store.vectors_of(texts(spark, 7_999, 8_080), "summary")
    vector_rows = collect_sorted_tuples(vectors_df)
    assert len(vector_rows) == 81
    assert sum_plan_metric(
        vectors_df, "Scan", "numOutputRows", "embedding"
    ) < 80 + 1.3 * 8_000 / (4 * store.table.buckets)
    assert (
        sum_plan_metric(vectors_df, "Exchange", "shuffleRecordsWritten", "embedding")
        == 0
    )

    monkeypatch.setattr(buckets, "MAX_LISTED_FILES", 1)
    assert (
        collect_sorted_tuples(store.vectors_of(texts(spark, 7_999, 8_080), "summary"))
        == vector_rows
    )


def test_adding_existing_texts_does_not_increase_bucket_count(
    spark, tmp_path, monkeypatch
):
    store = EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder())
    store.add_missing(texts(spark, 0, 150), "summary")
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    store.add_missing(texts(spark, 0, 150), "summary")
    assert store.table.buckets == 8 and store.table.unused_folders() == []

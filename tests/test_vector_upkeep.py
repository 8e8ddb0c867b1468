"""Tests for pruning unused vectors and migrating stored texts to another embedding model."""

from dataclasses import replace

import pytest

from pressgauge.cli import main
from pressgauge.models.embedders import FunctionEmbedder, HashingEmbedder
from pressgauge.operators.embedding import EmbeddingRunStats, EmbeddingStore
from pressgauge.plans.vectors.upkeep import (
    migrate_summary_vectors,
    refresh_summary_vectors,
)
from pressgauge.settings import Settings
from pressgauge.sources.buckets import BucketedTable
from pressgauge.sources.files import Folder
from pressgauge.sources.tables import read_stored_table
from pressgauge.streaming.news import stream_embed_summaries
from tests.compare import sum_plan_metric, collect_sorted_tuples
from tests.made_up import DAY, NOON, make_doc, make_event, pairs

DEFAULT_MODEL_ID = HashingEmbedder().model_id


def numbers(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("string(id) AS summary")


@pytest.fixture
def open_store(spark, tmp_path):
    """Seed a store with default-model embeddings for texts 0 to 99 and return a factory that reopens it like a new run."""

    def _open_store(embedder=HashingEmbedder()) -> EmbeddingStore:
        return EmbeddingStore(Folder(spark, f"{tmp_path}/embeddings"), embedder)

    _open_store().add_missing(numbers(spark, 0, 100), "summary")
    return _open_store


@pytest.fixture
def stop_after_a_write(monkeypatch):
    """Return a function that injects a failure immediately after the next vector write."""

    def inject_failure() -> None:
        original_write = BucketedTable._write

        def write_then_fail(*args):
            original_write(*args)
            monkeypatch.undo()
            raise InterruptedError

        monkeypatch.setattr(BucketedTable, "_write", write_then_fail)

    return inject_failure


@pytest.fixture
def three_days(make_tables):
    time_by_theme = {
        theme: NOON + day * DAY
        for day, theme in enumerate(("FIRST", "SECOND", "THIRD"))
    }
    return make_tables(
        news_events=[
            make_event(event_id, time_by_theme[theme], sourceurl=theme)
            for event_id, theme in enumerate(time_by_theme)
        ],
        news_docs=[
            make_doc(theme, theme, time, v2themes=theme)
            for theme, time in time_by_theme.items()
        ],
        market_pairs=pairs(("ZA", "S")),
    )


def changes_by_theme(df) -> dict[str, str]:
    return {
        text.split()[-1].rstrip("."): change
        for text, change in collect_sorted_tuples(df.select("combined", "change"))
    }


def test_unused_vectors_are_pruned_only_above_threshold(spark, open_store):
    retained_rows = collect_sorted_tuples(open_store().read().filter("int(text) >= 31"))
    stats, changes_df = open_store().refresh(
        numbers(spark, 30, 120), "summary", max_unused=0.25
    )
    assert stats == EmbeddingRunStats(2, embedded=20, skipped=70, failed=0)
    assert collect_sorted_tuples(changes_df.groupBy("change").count()) == [
        ("insert", 20),
        ("keep", 70),
        ("unused", 30),
    ]

    _, changes_df = open_store().refresh(
        numbers(spark, 31, 120), "summary", max_unused=0.25
    )
    assert collect_sorted_tuples(changes_df.groupBy("change").count()) == [
        ("delete", 31),
        ("keep", 89),
    ]
    store = open_store()
    assert collect_sorted_tuples(store.read().select("text")) == collect_sorted_tuples(
        numbers(spark, 31, 120)
    )
    assert collect_sorted_tuples(store.read().filter("run_no = 1")) == retained_rows
    assert len(store.read().inputFiles()) == store.table.buckets
    assert store.add_missing(numbers(spark, 0, 120), "summary") == EmbeddingRunStats(
        4, embedded=31, skipped=89, failed=0
    )


def test_source_without_texts_does_not_empty_store(spark, open_store):
    _, changes_df = open_store().refresh(
        spark.sql("SELECT string(NULL) AS summary"), "summary"
    )
    assert (
        collect_sorted_tuples(changes_df.groupBy("change").count()) == [("unused", 100)]
        and open_store().read().count() == 100
    )


def test_interrupted_pruning_leaves_store_intact(spark, open_store, stop_after_a_write):
    stop_after_a_write()
    with pytest.raises(InterruptedError):
        open_store().refresh(numbers(spark, 50, 100), "summary")
    assert collect_sorted_tuples(
        open_store().read().select("text")
    ) == collect_sorted_tuples(numbers(spark, 0, 100))


def test_interrupted_migration_resumes_and_models_join_without_shuffle(
    open_store, stop_after_a_write
):
    open_store().table.rewrite(buckets=16)
    stop_after_a_write()
    with pytest.raises(InterruptedError):
        open_store(HashingEmbedder(8)).adopt(DEFAULT_MODEL_ID)
    store = open_store(HashingEmbedder(8))
    migrated_count = store.read().count()
    assert 0 < migrated_count < 100
    assert store.adopt(DEFAULT_MODEL_ID) == EmbeddingRunStats(
        2, embedded=100 - migrated_count, skipped=migrated_count, failed=0
    )

    joined_df = store.beside(DEFAULT_MODEL_ID).selectExpr(
        "previous.width AS before", "embedding.width AS after"
    )
    assert collect_sorted_tuples(joined_df) == [(1536, 8)] * 100
    assert (
        sum_plan_metric(joined_df, "Exchange", "shuffleRecordsWritten", "text_key") == 0
    )


def test_migration_reports_text_rejected_by_new_model(spark, open_store, tmp_path):
    embedder = FunctionEmbedder(lambda text: [0.0, 1 / int(text)], "made-up", width=2)
    result_df = migrate_summary_vectors(
        spark, "no news is read", Settings(embedder=embedder, store_dir=str(tmp_path))
    )
    moments = dict(collect_sorted_tuples(result_df.select("combined", "vector_moment")))
    assert moments == {"0": None} | {
        str(number): 2 / number for number in range(1, 100)
    }
    assert collect_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/reports/texts_without_vector")
    ) == [("0",)]
    assert collect_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/reports/embedding_runs")
    ) == [(1, 99, 0, 1)]


@pytest.mark.parametrize(("streamed", "oldest"), [(False, "delete"), (True, "keep")])
def test_summary_outside_lookback_is_pruned_unless_referenced_by_stream(
    spark, three_days, tmp_path, streamed, oldest
):
    settings = Settings(
        as_of=NOON + 2 * DAY, lookback_hours=48, store_dir=str(tmp_path)
    )
    (stream_embed_summaries if streamed else refresh_summary_vectors)(
        spark, three_days, settings
    )
    result_df = refresh_summary_vectors(
        spark, three_days, replace(settings, as_of=NOON + 3 * DAY)
    )
    assert changes_by_theme(result_df) == {
        "FIRST": oldest,
        "SECOND": "keep",
        "THIRD": "keep",
    }


def test_cli_migrates_vectors_and_reports_missing_previous_model(
    spark, open_store, tmp_path, caplog
):
    command = [
        "migrate_summary_vectors",
        str(tmp_path),
        "--store-dir",
        str(tmp_path),
        "--vector-width",
        "8",
    ]
    assert main(command) == 0 and open_store(HashingEmbedder(8)).read().count() == 100
    assert (
        main([*command, "--previous-model", "absent"]) == 1
        and "'absent'" in caplog.text
    )

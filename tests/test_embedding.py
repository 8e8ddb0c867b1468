"""Tests for embedders, their retry policy, and the store that makes embedding runs resumable."""

import hashlib
import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pressgauge.functions.vectors import sparse_to_dense
from pressgauge.models.embedders import (
    FunctionEmbedder,
    HashingEmbedder,
    RateLimitError,
    RetryPolicy,
)
from pressgauge.operators import embedding
from pressgauge.operators.embedding import EmbeddingRunStats, EmbeddingStore
from pressgauge.plans.news.extracts import hourly_news_series
from pressgauge.plans.vectors.texts import embed_texts
from pressgauge.settings import Settings
from pressgauge.sources.buckets import BucketedTable
from pressgauge.sources.files import Folder
from pressgauge.sources.sizing import cores
from pressgauge.sources.tables import Table
from tests.compare import collect_sorted_tuples
from tests.made_up import make_doc, make_event, pairs


def test_hashing_embedder_returns_l2_normalized_token_counts():
    result = HashingEmbedder().embed(pa.array(["b A\na;", "a, a: B", ". ;", "", None]))
    token_index = {
        token: int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 1536
        for token in "ab"
    }
    first, second, tokenless, empty, null = result.embedding.to_pylist()
    assert dict(zip(first["slots"], first["components"])) == {
        token_index["a"]: 2 / math.sqrt(5),
        token_index["b"]: 1 / math.sqrt(5),
    }
    assert second == first
    assert tokenless == {"width": 1536, "slots": [], "components": []}
    assert (empty, null) == (None, None)
    assert result.status.to_pylist() == ["ok", "ok", "ok", "empty", "empty"]


@pytest.mark.parametrize("texts", [[None], [" "]])
def test_hashing_embedder_handles_batch_without_tokens(texts):
    assert len(HashingEmbedder().embed(pa.array(texts, pa.string())).embedding) == 1


@pytest.mark.parametrize(
    ("replies", "status", "waits"),
    [
        ([[1, 0]], "ok", []),
        ([RateLimitError] * 4 + [[1, 0]], "ok", [1, 2, 4, 8]),
        ([RateLimitError] * 5, "rate_limited", [1, 2, 4, 8]),
        ([RateLimitError, OSError], "failed", [1]),
        ([[1, 2, 3]], "failed", []),
        ([[1, math.nan]], "failed", []),
    ],
)
def test_only_rate_limit_errors_are_retried(replies, status, waits):
    pending_responses, sleep_calls = list(replies), []

    def fake_service(text):
        response = pending_responses.pop(0)
        if isinstance(response, type):
            raise response
        return response

    result = FunctionEmbedder(
        fake_service, "made-up", 2, RetryPolicy(sleep=sleep_calls.append)
    ).embed(pa.array(["text"]))
    assert [column[0].as_py() for column in result[:3]] == [
        status,
        len(replies),
        sum(waits),
    ]
    assert sleep_calls == waits
    assert result.embedding[0].is_valid == (status != "rate_limited")


def test_interrupted_run_resumes_from_last_commit(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    texts_df = spark.range(60).selectExpr("concat('text ', id % 30) AS summary")
    original_append = BucketedTable.append

    def append_and_interrupt(table, *args):
        original_append(table, *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedTable, "append", append_and_interrupt)
        EmbeddingStore(folder, HashingEmbedder(texts_per_commit=10)).add_missing(
            texts_df, "summary"
        )

    store = EmbeddingStore(folder, HashingEmbedder())
    committed_count = store.read().count()
    assert 0 < committed_count < 30
    assert store.add_missing(texts_df, "summary") == EmbeddingRunStats(
        2, embedded=30 - committed_count, skipped=committed_count, failed=0
    )
    assert store.add_missing(texts_df, "summary").embedded == 0
    assert store.read().count() == 30
    assert (
        EmbeddingStore(folder, HashingEmbedder(8))
        .add_missing(texts_df, "summary")
        .embedded
        == 30
    )


def test_rerun_after_partial_commit_creates_no_duplicates(spark, tmp_path):
    store = EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder())
    texts_df = spark.range(200).selectExpr("string(id) AS summary")
    store.add_missing(texts_df, "summary", min_commits=1)
    # Simulate a crash during job commit, with some task output files still under _temporary.
    for task_id, file in enumerate(sorted(tmp_path.rglob("*.parquet"))[::2]):
        (task_dir := file.parent / f"_temporary/0/task_{task_id}").mkdir(parents=True)
        file.rename(task_dir / file.name)
    assert 0 < store.add_missing(texts_df, "summary").embedded < 200
    assert collect_sorted_tuples(store.read().select("text")) == collect_sorted_tuples(
        texts_df
    )


def test_salting_frequent_text_does_not_change_results(spark, tmp_path):
    store = EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder())
    df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'same' WHEN 1 THEN string(id) END AS summary"
    )
    assert collect_sorted_tuples(
        store.with_embeddings(df, "summary", slice_rows=5)
    ) == collect_sorted_tuples(store.attach(df, "summary"))


def test_custom_embedder_is_used_and_failures_are_excluded_from_mean(
    spark, make_tables, tmp_path
):
    themes = {1: "LOW", 2: "HIGH", 3: "BROKEN"}
    data_dir = make_tables(
        news_events=[
            make_event(event_id, sourceurl=theme) for event_id, theme in themes.items()
        ],
        news_docs=[make_doc(theme, theme, v2themes=theme) for theme in themes.values()],
        market_pairs=pairs(("ZA", "S")),
    )
    embedder = FunctionEmbedder(
        lambda text: {"LOW.": [1, 2], "HIGH.": [5, -2]}[text.split()[-1]],
        "made-up",
        width=2,
    )
    hourly_news_series(
        spark, data_dir, Settings(embedder=embedder, store_dir=str(tmp_path))
    )
    series_df = Table(Folder(spark, f"{tmp_path}/hourly_news_series")).read()
    assert collect_sorted_tuples(
        series_df.select("event_count", sparse_to_dense(col("embedding")))
    ) == [(3, [3.0, 0.0])]


def test_commit_size_is_bounded_by_task_waves(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(embedding, "TEXTS_PER_TASK", 1)
    texts_df = spark.range(3 * embedding.WAVES_PER_COMMIT * cores(spark)).selectExpr(
        "string(id) AS summary"
    )
    EmbeddingStore(Folder(spark, str(tmp_path)), HashingEmbedder()).add_missing(
        texts_df, "summary"
    )
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 3


def test_documents_that_fail_to_embed_are_reported(spark, make_tables, tmp_path):
    data_dir = make_tables(
        documents=[{"doc_id": 1, "text": "2"}, {"doc_id": 2, "text": "no number"}]
    )
    embedder = FunctionEmbedder(lambda text: [float(text)], "made-up", width=1)
    assert collect_sorted_tuples(
        embed_texts(
            spark, data_dir, Settings(embedder=embedder, store_dir=str(tmp_path))
        )
    ) == [(1, 0, 2.0)]
    report_df = Table(
        Folder(spark, f"{tmp_path}/reports/documents_without_vector")
    ).read()
    assert collect_sorted_tuples(report_df.select("doc_id", "status")) == [
        (2, "failed")
    ]

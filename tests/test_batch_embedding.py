"""Tests for batch embedding and embedding-based news ranking, using fake models."""

import math
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pressgauge.models.embedders import BatchEmbedder, RateLimitError, RetryPolicy
from pressgauge.operators.embedding import embed
from pressgauge.plans.news.interests import rank_news_by_interest
from pressgauge.settings import Settings
from pressgauge.sources.tables import read_stored_table
from tests.compare import collect_sorted_tuples
from tests.made_up import make_doc, make_event, pairs


def make_recording_embedder(calls: list, **options) -> BatchEmbedder:
    def model(batch):
        calls.append(batch)
        if "bad" in batch:
            raise ValueError("rejected")
        return [
            [len(text), math.nan if text == "nan" else 1]
            for text in batch
            if text != "lost"
        ]

    return BatchEmbedder(lambda: model, "made-up", 2, **options)


def test_model_is_loaded_once_per_worker_and_called_once_per_batch(spark, tmp_path):
    log_path = str(tmp_path / "log")

    def log_event(event):
        with open(log_path, "a") as log_file:
            log_file.write(f"{os.getpid()} {event}\n")

    def load_model():
        log_event("load")
        return lambda batch: log_event(len(batch)) or [[float(text)] for text in batch]

    texts_df = spark.range(1, 2_001, numPartitions=100).selectExpr(
        "id", "string(id) AS text"
    )
    result_df = embed(
        texts_df, "text", BatchEmbedder(load_model, "made-up", 1, batch_texts=10)
    )
    assert all(
        [row_id] == vector
        for row_id, vector in collect_sorted_tuples(
            result_df.select("id", "embedding.components")
        )
    )
    entries = [line.split() for line in (tmp_path / "log").read_text().splitlines()]
    load_counts = Counter(worker for worker, event in entries if event == "load")
    assert (
        set(load_counts.values()) == {1}
        and load_counts.keys() == {worker for worker, _ in entries}
        and len(load_counts) < 100
    )
    assert [event for _, event in entries if event != "load"] == ["10"] * 200


def test_batches_are_deduplicated_sorted_by_length_and_within_size_limits():
    calls = []
    texts = ["ccc", "a", None, "x" * 20, "a", "", "b", "dddd", "c", "d"]
    result = make_recording_embedder(calls, batch_texts=3, batch_chars=6).embed(
        pa.array(texts)
    )
    assert calls == [["a", "b", "c"], ["d", "ccc"], ["dddd"], ["x" * 20]]
    lengths = [
        vector and vector["components"][0] for vector in result.embedding.to_pylist()
    ]
    assert lengths == [len(text) if text else None for text in texts]


@pytest.mark.parametrize("spoiler", ["bad", "nan", "lost"])
def test_bad_text_is_isolated_with_few_model_calls(spoiler):
    calls = []
    texts = [*(f"text {i}" for i in range(63)), spoiler]
    result = make_recording_embedder(calls).embed(pa.array(texts))
    assert result.status.to_pylist() == ["ok"] * 63 + ["failed"] and len(calls) <= 13
    assert [vector["components"] for vector in result.embedding.to_pylist()[:63]] == [
        [len(t), 1] for t in texts[:63]
    ]


@pytest.mark.parametrize(
    ("limited", "status", "waits"),
    [(2, "ok", [1, 2]), (9, "rate_limited", [1, 2, 4, 8])],
)
def test_rate_limited_batch_is_retried_without_splitting(limited, status, waits):
    sleep_calls, batch_sizes = [], []

    def model(batch):
        batch_sizes.append(len(batch))
        if len(batch_sizes) <= limited:
            raise RateLimitError
        return [[1.0]] * len(batch)

    embedder = BatchEmbedder(
        lambda: model, "made-up", 1, retries=RetryPolicy(sleep=sleep_calls.append)
    )
    assert embedder.embed(pa.array(["a", "b"])).status.to_pylist() == [status] * 2
    assert sleep_calls == waits and set(batch_sizes) == {2}


def test_model_load_error_fails_job(spark):
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        embed(
            spark.sql("SELECT 'a' AS text"),
            "text",
            BatchEmbedder(lambda: 1 / 0, "made-up"),
        ).collect()


def test_ranking_uses_max_cosine_similarity_per_event_and_reports_rejected_texts(
    spark, make_tables, tmp_path
):
    vectors = {
        "ZA": [2, 0],
        "NEAR.": [4, 3],
        "FAR.": [3, 4],
        "AGAINST.": [-1, 0],
        "ZERO.": [0, 0],
    }
    themes = {
        1: ["FAR", "NEAR", "NEAR"],
        2: ["FAR"],
        3: ["FAR", "BROKEN"],
        4: ["BROKEN"],
        5: ["ZERO"],
        6: ["AGAINST"],
    }
    data_dir = make_tables(
        news_events=[
            *(make_event(n, sourceurl=str(n)) for n in themes),
            make_event(7, country="ZB", sourceurl="2"),
        ],
        news_docs=[
            make_doc(f"{n} {theme}", str(n), v2themes=theme)
            for n, event_themes in themes.items()
            for theme in event_themes
        ],
        market_pairs=pairs(("ZA", "A"), ("ZA", "B"), ("ZB", "A")),
    )
    embedder = BatchEmbedder(
        lambda: lambda batch: [vectors[text.split()[-1]] for text in batch],
        "made-up",
        2,
    )
    settings = Settings(
        embedder=embedder,
        interest="trade of {country}",
        top_events=4,
        store_dir=str(tmp_path),
    )
    ranked_df = rank_news_by_interest(spark, data_dir, settings).drop(
        "added_time", "sourceurl"
    )
    assert collect_sorted_tuples(ranked_df) == [
        ("ZA", 1, 1, 0.8),
        ("ZA", 2, 3, 0.6),
        ("ZA", 3, 2, 0.6),
        ("ZA", 4, 5, 0.0),
    ]
    rejected_rows = collect_sorted_tuples(
        read_stored_table(spark, f"{tmp_path}/reports/texts_without_vector")
    )
    assert [text.split()[-1] for (text,) in rejected_rows] == ["BROKEN.", "ZB"]

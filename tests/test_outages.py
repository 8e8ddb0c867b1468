"""Test embedding during model outages and input rejections, using fake models and simulated errors."""

from pathlib import Path

import pyarrow as pa
import pytest

from pressgauge.cli import main
from pressgauge.models.embedders import (
    BatchEmbedder,
    FunctionEmbedder,
    RateLimitError,
    RetryPolicy,
)
from pressgauge.models.outages import (
    MAX_FAILURES,
    PROBE,
    CircuitBreaker,
    ModelUnavailableError,
)
from pressgauge.operators.embedding import EmbeddingRunStats, EmbeddingStore
from pressgauge.settings import Settings
from pressgauge.sources.files import Folder
from pressgauge.sources.tables import read_stored_table
from pressgauge.streaming.news import PENDING_SUMMARIES_TABLE, stream_embed_summaries
from tests.compare import collect_sorted_tuples
from tests.made_up import make_doc

NO_RETRY_POLICY = RetryPolicy(max_attempts=1)


def make_quota_limited_embedder(
    log_path: Path, quota: int = 10**6, rejects: str = "\0"
) -> FunctionEmbedder:
    """Build a fake embedder that logs calls, serves the first ``quota``, and rejects texts containing ``rejects``."""

    def embed(text: str) -> list[float]:
        with log_path.open("a") as log_file:
            log_file.write(f"{text!r}\n")
        if len(log_path.read_text().splitlines()) > quota:
            raise RateLimitError
        return [] if rejects in text else [len(text)]

    return FunctionEmbedder(embed, "made-up", 1, NO_RETRY_POLICY, max_tasks=1)


def read_logged_calls(log_path: Path) -> list[str]:
    return log_path.read_text().splitlines()


def test_exhausted_quota_aborts_run_and_next_run_resumes_from_saved_embeddings(
    spark, tmp_path
):
    folder = Folder(spark, f"{tmp_path}/store")
    texts_df = spark.range(1_000).selectExpr("string(id) AS summary")
    with pytest.raises(ModelUnavailableError, match="100 of 1,000"):
        EmbeddingStore(
            folder, make_quota_limited_embedder(tmp_path / "first", quota=100)
        ).add_missing(texts_df, "summary")
    assert len(read_logged_calls(tmp_path / "first")) <= 100 + 2 * MAX_FAILURES

    store = EmbeddingStore(folder, make_quota_limited_embedder(tmp_path / "second"))
    assert store.add_missing(texts_df, "summary") == EmbeddingRunStats(
        2, embedded=900, skipped=100, failed=0
    )
    successful_calls = read_logged_calls(tmp_path / "first")[:100] + read_logged_calls(
        tmp_path / "second"
    )
    assert sorted(successful_calls) == sorted(f"'{number}'" for number in range(1_000))
    assert collect_sorted_tuples(store.read().select("text")) == collect_sorted_tuples(
        texts_df
    )


def test_consecutive_rejections_are_not_treated_as_outage(spark, tmp_path):
    store = EmbeddingStore(
        Folder(spark, f"{tmp_path}/store"),
        make_quota_limited_embedder(tmp_path / "log", rejects="bad"),
    )
    texts_df = spark.range(400).selectExpr(
        "if(id = 0, 'good', concat('bad ', id)) AS summary"
    )
    assert store.add_missing(texts_df, "summary") == EmbeddingRunStats(
        1, embedded=1, skipped=0, failed=399
    )
    assert repr(PROBE) in read_logged_calls(tmp_path / "log") and collect_sorted_tuples(
        store.read().select("text")
    ) == [("good",)]
    assert collect_sorted_tuples(
        store.lacking(texts_df.union(texts_df), "summary")
    ) == collect_sorted_tuples(texts_df.filter("summary <> 'good'"))


def test_circuit_breaker_ignores_empty_texts_and_skips_batches_once_open():
    batches, outages = [], []
    breaker = CircuitBreaker(
        BatchEmbedder(lambda: batches.append, "made-up", 1), lambda: outages.append(1)
    )
    breaker.embed(pa.array(["", None] * MAX_FAILURES))
    breaker.embed(pa.array([str(number) for number in range(MAX_FAILURES - 1)]))
    assert not outages and [PROBE] not in batches

    breaker.embed(pa.array(["one more"]))
    result = breaker.embed(pa.array(["too", "late"]))
    assert outages == [1] and batches[-2:] == [["one more"], [PROBE]]
    assert (
        result.status.to_pylist() == ["unavailable"] * 2
        and result.embedding.null_count == 2
    )


def test_stream_retries_failed_summary_each_run_until_embedded(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(
        news_docs=[
            make_doc(theme, theme, v2themes=theme) for theme in ("CALM", "STORM")
        ]
    )

    def run_stream(log_name: str, **embedder_kwargs) -> tuple[list, list, int]:
        settings = Settings(
            embedder=make_quota_limited_embedder(
                tmp_path / log_name, **embedder_kwargs
            ),
            store_dir=f"{tmp_path}/store",
        )
        embedded_df = (
            stream_embed_summaries(spark, data_dir, settings)
            .filter("nonzeros = 1")
            .select("gkgrecordid")
        )
        pending_df = read_stored_table(
            spark, f"{tmp_path}/store/{PENDING_SUMMARIES_TABLE}"
        ).select("retries")
        return (
            collect_sorted_tuples(embedded_df),
            collect_sorted_tuples(pending_df),
            len(read_logged_calls(tmp_path / log_name)),
        )

    assert run_stream("first", rejects="STORM") == ([("CALM",)], [(0,)], 2)
    assert run_stream("second", rejects="STORM") == ([("CALM",)], [(1,)], 1)
    assert run_stream("third") == ([("CALM",), ("STORM",)], [], 1)


def test_cli_loads_embedder_from_user_module(
    spark, make_tables, tmp_path, monkeypatch, capsys
):
    (tmp_path / "my_models.py").write_text(
        "from pressgauge.models.embedders import BatchEmbedder\n"
        "LENGTHS = BatchEmbedder(lambda: lambda texts: [[len(text)] for text in texts], 'lengths', 1)\n"
    )
    monkeypatch.syspath_prepend(tmp_path)
    command = [
        "embed_texts",
        str(make_tables(documents=[{"doc_id": 7, "text": "four"}])),
        "--embedder",
    ]
    assert main([*command, "my_models:LENGTHS", "--output", f"{tmp_path}/vectors"]) == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/vectors")) == [
        (7, 0, 4.0)
    ]

    for invalid_spec in (
        "my_models:ABSENT",
        "my_models:BatchEmbedder",
        "no_such_module:LENGTHS",
        "not a name",
    ):
        with pytest.raises(SystemExit):
            main([*command, invalid_spec])
        assert repr(invalid_spec) in capsys.readouterr().err

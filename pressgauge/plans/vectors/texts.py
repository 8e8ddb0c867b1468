"""Jobs that embed texts."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from pressgauge.functions.times import time_literal
from pressgauge.functions.vectors import count_nonzero, sparse_checksum
from pressgauge.models.arrays import create_small_df
from pressgauge.models.embedders import (
    Embedder,
    FunctionEmbedder,
    HashingEmbedder,
    RateLimitError,
    RetryPolicy,
)
from pressgauge.operators.embedding import RUN_STATS_SCHEMA, embed
from pressgauge.operators.news import with_entity_lists_and_summary
from pressgauge.plans.news.stages import NewsStages, get_embedding_store
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small

# Cutoff times for three successive runs: the first is a partial run, and the other two receive the full input.
RUN_LIMITS = (datetime(2024, 3, 1), None, None)


class FlakyEmbeddingService(FunctionEmbedder):
    """Simulates an unreliable hosted model so that the retry policy can be tested offline.

    The text's length in bytes, modulo 20, selects the failure mode: 1 to 6 are rate-limited that many times, 7 always
    fails, and 8 is rate-limited once and then fails.
    """

    def request(self, text: str) -> Callable[[], Sequence[float]]:
        failure_mode = len(text.encode()) % 20
        attempt_counter = count(1)
        rate_limited_attempts = (
            failure_mode if failure_mode <= 6 else int(failure_mode == 8)
        )

        def call_service() -> Sequence[float]:
            if next(attempt_counter) <= rate_limited_attempts:
                raise RateLimitError
            if failure_mode in (7, 8):
                raise ConnectionError("The service is unavailable")
            return self.function(text)

        return call_service


def embed_texts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Embed the full text of every document with the configured embedder.

    Each document's status and vector are written to ``document_vectors``; the result lists the non-zero components of
    the valid vectors. Documents that are empty, were rejected by the embedder or failed to embed are also listed in
    ``reports/documents_without_vector``.
    """
    run = JobRun(spark, data_dir, settings)
    vectors_df = _embed_documents(run, settings.embedder, "document_vectors").filter(
        "status = 'ok'"
    )
    components = inline(arrays_zip("embedding.slots", "embedding.components"))
    return vectors_df.select("doc_id", components).toDF("doc_id", "slot", "component")


def embed_with_retries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Embed every document through a service that may rate-limit or fail, and return each document's outcome.

    The offline embedder never fails, so it is wrapped in :class:`FlakyEmbeddingService` with backoff sleeps disabled.
    """
    run = JobRun(spark, data_dir, settings)
    service = (
        _make_flaky_service(settings.embedder)
        if isinstance(settings.embedder, HashingEmbedder)
        else settings.embedder
    )
    results_df = _embed_documents(run, service, "document_outcomes")
    checksum = sparse_checksum(col("embedding")).alias("vector_moment")
    return results_df.select("doc_id", "status", "attempts", "wait_seconds", checksum)


def embed_summaries_resumable(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    run_limits: Sequence[datetime | None] = RUN_LIMITS,
) -> DataFrame:
    """Populate the summary vector store incrementally, embedding only the missing texts in each run.

    Each run receives the summaries of events before its cutoff in ``run_limits``, or all summaries if the cutoff is
    None. Returns the store's contents with the number of the run that added each text. Per-run counts of embedded and
    skipped texts are written to ``reports/embedding_runs``.
    """
    run = JobRun(spark, data_dir, settings)
    summaries_df = with_entity_lists_and_summary(NewsStages(run).joined())
    texts_df = materialize(
        summaries_df.groupBy("combined").agg(F.min("added_time").alias("first_added"))
    )
    batches = (
        (
            texts_df.filter(col("first_added") < time_literal(cutoff))
            if cutoff
            else texts_df
        )
        for cutoff in run_limits
    )
    run_stats = [
        asdict(get_embedding_store(run).add_missing(batch_df, "combined"))
        for batch_df in batches
    ]
    run.write(
        "reports/embedding_runs", create_small_df(spark, run_stats, RUN_STATS_SCHEMA)
    )
    return (
        get_embedding_store(run)
        .read()
        .select(
            col("text").alias("combined"),
            "run_no",
            count_nonzero(col("embedding")).alias("nonzeros"),
            sparse_checksum(col("embedding")).alias("vector_moment"),
        )
    )


def _embed_documents(run: JobRun, embedder: Embedder, table: str) -> DataFrame:
    """Embed all documents, write the results to ``table`` and report the documents without a valid vector."""
    results_df = run.write(
        table,
        embed(repartition_if_small(run.source("documents")), "text", embedder),
        model_id=embedder.model_id,
    )
    failed_df = results_df.filter("status <> 'ok'").drop("embedding")
    run.report("documents_without_vector", failed_df, "documents have no good vector")
    return results_df


def _make_flaky_service(embedder: HashingEmbedder) -> FlakyEmbeddingService:
    def embed_dense(text: str) -> np.ndarray:
        sparse_vector = embedder.embed(pa.array([text])).embedding[0]
        dense_vector = np.zeros(embedder.width)
        dense_vector[sparse_vector["slots"].values.to_numpy()] = sparse_vector[
            "components"
        ].values.to_numpy()
        return dense_vector

    return FlakyEmbeddingService(
        embed_dense,
        embedder.model_id,
        embedder.width,
        RetryPolicy(sleep=lambda seconds: None),
    )

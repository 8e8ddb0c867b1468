"""Maintenance jobs that update the summary vector store as the lookback window advances or the model changes."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pressgauge.functions.vectors import count_nonzero, sparse_checksum
from pressgauge.models.arrays import create_small_df
from pressgauge.operators.embedding import RUN_STATS_SCHEMA, EmbeddingRunStats
from pressgauge.plans.news.stages import (
    STREAMED_SUMMARIES_TABLE,
    NewsStages,
    get_embedding_store,
)
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def refresh_summary_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sync the vector store with the lookback window by embedding new summaries and deleting expired ones.

    Deleting rewrites the whole store, so it is deferred until the unused fraction exceeds ``max_unused_vectors``.
    Summaries held by ``stream_embed_summaries`` are retained. Summaries for other countries count as unused and are
    re-embedded by the next job that needs them. Returns every previously or currently stored text with its ``change``:
    ``insert``, ``keep``, ``unused`` or ``delete``.
    """
    run = JobRun(spark, data_dir, settings)
    required_df = NewsStages(run).summaries().select("combined")
    if (streamed_table := run.table(STREAMED_SUMMARIES_TABLE)).exists():
        required_df = required_df.union(streamed_table.read().select("combined"))
    run_stats, changes_df = get_embedding_store(run).refresh(
        required_df, "combined", settings.max_unused_vectors
    )
    _write_run_report(run, run_stats)
    checksum = sparse_checksum(col("embedding")).alias("vector_moment")
    return changes_df.select(
        col("text").alias("combined"), "change", "run_no", checksum
    )


def migrate_summary_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Migrate to the current embedder in a single job by re-embedding every text stored for ``previous_model``.

    The job reads no news, so it also covers texts whose sources have expired. The previous vectors remain available
    throughout, and an interrupted run resumes where it stopped. Returns each text with the checksums of its old and new
    vectors. Texts rejected by the new model have nulls for the new vector and are listed in
    ``reports/texts_without_vector``.
    """
    run = JobRun(spark, data_dir, settings)
    store = get_embedding_store(run)
    _write_run_report(run, store.adopt(settings.previous_model))
    comparison_df = store.beside(settings.previous_model)
    run.report(
        "texts_without_vector",
        comparison_df.filter("run_no IS NULL").select("text"),
        "texts could not be embedded",
    )
    return comparison_df.select(
        col("text").alias("combined"),
        sparse_checksum(col("previous")).alias("previous_moment"),
        "run_no",
        count_nonzero(col("embedding")).alias("nonzeros"),
        sparse_checksum(col("embedding")).alias("vector_moment"),
    )


def _write_run_report(run: JobRun, run_stats: EmbeddingRunStats) -> None:
    run.write(
        "reports/embedding_runs",
        create_small_df(run.spark, [asdict(run_stats)], RUN_STATS_SCHEMA),
    )

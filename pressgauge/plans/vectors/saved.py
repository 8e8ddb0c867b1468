"""Jobs that process saved responses from a hosted embedding model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pressgauge.functions.vectors import dense_checksum
from pressgauge.operators import saved_vectors
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize


def compact_vector_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compact the saved responses into the ``event_vectors`` table, keeping the latest valid vector per event and model.

    Invalid responses and responses for unknown events are quarantined with a rejection reason. The new table
    becomes visible only after the write completes.
    """
    run = JobRun(spark, data_dir, settings)
    validated_df = materialize(
        saved_vectors.review_replies(
            run.source("event_vectors"), run.source("news_events")
        )
    )
    rejected_df = validated_df.filter("status <> 'ok'").withColumnRenamed(
        "status", "reason"
    )
    run.report("rejected_vectors", rejected_df, "saved replies were set aside")
    compacted_df = run.write("event_vectors", saved_vectors.clean_store(validated_df))
    checksum = dense_checksum(col("embedding")).alias("vector_moment")
    return compacted_df.select(
        "globaleventid", "model_id", "dims", "saved_at", checksum, "replies"
    )


def attach_event_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each extracted event to its saved vector, with a status that explains any missing vector.

    Full vectors are written to ``events_with_vectors``; the result contains only their checksum, ``vector_moment``.
    """
    run = JobRun(spark, data_dir, settings)
    events_df = NewsStages(run).articles().select("country", "globaleventid")
    joined_df = saved_vectors.attach_vectors(
        events_df, run.source("event_vectors"), settings.vector_model
    )
    stored_df = run.write(
        "events_with_vectors", joined_df, model_id=settings.vector_model
    )
    return stored_df.select(
        *events_df.columns,
        "status",
        "saved_at",
        dense_checksum(col("embedding")).alias("vector_moment")
    )


def pending_event_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the events that each model has yet to embed, in checkpoint batches of 500."""
    run = JobRun(spark, data_dir, settings)
    return saved_vectors.pending_work(
        run.source("news_events"), run.source("event_vectors"), settings.task_rows
    )


def hourly_vector_centroids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average the valid event vectors by model, action country and hour, returning one row per vector dimension."""
    return saved_vectors.centroid_components(
        _compute_centroids(JobRun(spark, data_dir, settings))
    )


def hourly_centroid_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the change in direction between consecutive hourly centroids, as an indicator of topic drift."""
    return saved_vectors.centroid_shift(
        _compute_centroids(JobRun(spark, data_dir, settings))
    )


def _compute_centroids(run: JobRun) -> DataFrame:
    return saved_vectors.hourly_centroids(
        run.source("news_events"), run.source("event_vectors")
    )

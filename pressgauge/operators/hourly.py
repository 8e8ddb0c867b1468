"""Aggregation of news events into an hourly time series per country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pressgauge.columns import COUNTRY_HOUR_KEY, NEWS_METRIC_COLUMNS
from pressgauge.functions.numbers import multiset_hash, total
from pressgauge.functions.times import floor_hour
from pressgauge.operators.centroids import average_packed_embeddings
from pressgauge.operators.embedding import text_key
from pressgauge.operators.news import with_document_counts, extract_row_count


def with_news_hour(events: DataFrame) -> DataFrame:
    """Add ``news_hour`` and drop events whose timestamp could not be parsed."""
    return events.filter(col("added_time").isNotNull()).withColumn(
        "news_hour", floor_hour(col("added_time"))
    )


def news_measure_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions for the six news metrics, weighting each row by ``weight``."""
    weight = lit(weight)

    def weighted_mean(name: str) -> Column:
        return F.sum(col(name) * weight) / F.sum(when(col(name).isNotNull(), weight))

    return [
        weighted_mean("goldsteinscale").alias("avg_goldstein"),
        total(col("nummentions") * weight).alias("total_mentions"),
        total(col("numsources") * weight).alias("total_sources"),
        total(col("numarticles") * weight).alias("total_articles"),
        weighted_mean("avgtone").alias("avg_tone"),
        F.sum(weight).alias("event_count"),
    ]


def hourly_measures(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Compute the six news metrics per country and hour. Supports batch and streaming DataFrames."""
    return (
        with_news_hour(events)
        .groupBy(*COUNTRY_HOUR_KEY)
        .agg(*news_measure_aggregates(weight))
    )


def build_hourly_series(enriched_events: DataFrame) -> DataFrame:
    """Compute the six news metrics and the packed mean ``embedding`` per country and hour.

    Rows without a vector are excluded from the mean. An hour with no vectors has a null embedding.
    """
    mean_embeddings = average_packed_embeddings(
        with_news_hour(enriched_events), COUNTRY_HOUR_KEY
    ).drop("vectors")
    return hourly_measures(enriched_events).join(
        mean_embeddings, list(COUNTRY_HOUR_KEY), "left"
    )


def build_hourly_series_from_summaries(
    summaries: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Like :func:`build_hourly_series`, but for events with a ``combined`` summary text, weighted by ``rows``.

    Rows are pre-aggregated by hour and text before the join with ``vectors`` (``text_key``, ``embedding``),
    so even a text shared by a third of all events is joined only once per country and hour.
    """
    by_text = with_news_hour(summaries).groupBy(
        *COUNTRY_HOUR_KEY, text_key(col("combined")).alias("text_key")
    )
    counts = by_text.agg(F.sum("rows").alias("rows"))
    mean_embeddings = average_packed_embeddings(
        counts.join(vectors, "text_key"), COUNTRY_HOUR_KEY, col("rows")
    ).drop("vectors")
    return hourly_measures(summaries, col("rows")).join(
        mean_embeddings, list(COUNTRY_HOUR_KEY), "left"
    )


def aggregate_fingerprinted_measures(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Compute the six news metrics and a ``fingerprint`` of the event and annotation rows per country and hour."""
    with_counts = with_document_counts(
        events, docs, multiset_hash("gkgrecordid").alias("_annotations")
    )
    fingerprint = multiset_hash("globaleventid", "documents", "_annotations").alias(
        "fingerprint"
    )
    return (
        with_news_hour(with_counts)
        .groupBy(*COUNTRY_HOUR_KEY)
        .agg(*news_measure_aggregates(extract_row_count()), fingerprint)
    )


def diff_hourly_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two fingerprinted series, returning each hour's ``change`` type, ``old_event_count`` and new values."""
    old_fingerprints = old.select(
        *COUNTRY_HOUR_KEY,
        col("event_count").alias("old_event_count"),
        col("fingerprint").alias("_old_fingerprint")
    )
    change_type = (
        when(col("old_event_count").isNull(), "insert")
        .when(col("event_count").isNull(), "delete")
        .when(col("_old_fingerprint") != col("fingerprint"), "update")
        .otherwise("keep")
    )
    return old_fingerprints.join(new, list(COUNTRY_HOUR_KEY), "full").select(
        *COUNTRY_HOUR_KEY,
        change_type.alias("change"),
        "old_event_count",
        *NEWS_METRIC_COLUMNS,
        "fingerprint"
    )

"""Jobs that extract, enrich and summarize each country's news and aggregate it by hour."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pressgauge.columns import (
    COUNTRY_CODE_COLUMNS,
    COUNTRY_HOUR_KEY,
    NEWS_METRIC_COLUMNS,
)
from pressgauge.functions.entities import ENTITY_LIST_SPECS, entity_list_columns
from pressgauge.functions.times import time_literal
from pressgauge.functions.vectors import length, sparse_checksum
from pressgauge.functions.wording import long_summary
from pressgauge.operators.news import (
    ARTICLE_KEY,
    with_document_counts,
    extract_row_count,
)
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings

EXTRACT_KEY = ("country", "globaleventid", "gkgrecordid")
STAGES = {"raw": NewsStages.extract, "enriched": NewsStages.enriched}
# Requests on either side of each snapshot type's expiry boundary.
SNAPSHOT_REQUESTS = (
    ("raw", datetime(2024, 3, 20)),
    ("enriched", datetime(2024, 3, 25)),
    ("raw", datetime(2024, 3, 25, 0, 0, 1)),
    ("enriched", datetime(2024, 4, 1)),
    ("enriched", datetime(2024, 4, 1, 0, 0, 1)),
)


def extract_country_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extracts each country's news in the lookback window: one event per article, joined to its annotations.

    Events are deduplicated to the latest per article so that each story counts once. Annotations are not deduplicated,
    so an event appears once per annotation. The extract is saved as a snapshot and reused until it expires.
    """
    return NewsStages(JobRun(spark, data_dir, settings)).extract().rows


def enrich_country_news(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adds short entity lists, a summary and the summary's embedding to each row of the extract.

    The stored table has all columns and the full vectors; the result has a ``vector_moment`` checksum instead.
    """
    enriched = NewsStages(JobRun(spark, data_dir, settings)).enriched().rows
    checksum = sparse_checksum(col("embedding")).alias("vector_moment")
    return enriched.select(
        *EXTRACT_KEY, "added_time", *ENTITY_LIST_SPECS, "combined", checksum
    )


def hourly_news_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregates the enriched news into six measures and a mean embedding per country and hour.

    The ``hourly_news_series`` table stores the full mean vectors; the result has their norm and checksum instead.
    """
    run = JobRun(spark, data_dir, settings)
    series = run.write("hourly_news_series", NewsStages(run).series())
    return series.select(
        *COUNTRY_HOUR_KEY,
        *NEWS_METRIC_COLUMNS,
        length(col("embedding.components")).alias("centroid_norm"),
        sparse_checksum(col("embedding")).alias("centroid_moment"),
    )


def reuse_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    requests: Sequence[tuple[str, datetime]] = SNAPSHOT_REQUESTS,
) -> DataFrame:
    """Runs a sequence of requests for the ``raw`` or ``enriched`` news and reports the staleness of each result.

    Each request sees only rows ingested by its request time. For each request and country, the report shows whether
    a snapshot was reused, when its sources were read, and its row count.
    """
    run = JobRun(spark, data_dir, settings)
    reports = []
    for call_no, (stage, request_time) in enumerate(requests, start=1):
        snapshot = STAGES[stage](
            NewsStages(
                run,
                replace(
                    settings.lookback, as_of=request_time, ingested_by=request_time
                ),
            )
        )
        reports.append(
            snapshot.rows.groupBy(lit(call_no).alias("call_no"), "country").agg(
                lit(snapshot.reused).alias("reused"),
                time_literal(snapshot.data_time).alias("data_time"),
                count("*").alias("row_count"),
                F.min("added_time").alias("oldest_added"),
            )
        )
    return reduce(DataFrame.union, reports)


def long_event_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Builds a long summary for each row of the extract, including its class, impact, tone and coverage."""
    extract = (
        NewsStages(JobRun(spark, data_dir, settings))
        .joined()
        .withColumns(entity_list_columns())
    )
    return extract.select(
        *EXTRACT_KEY, long_summary(col("event_date")).alias("long_summary")
    )


def country_extract_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reports matched events, deduplicated articles and the fan-out of the annotation join per country."""
    run = JobRun(spark, data_dir, settings)
    stages = NewsStages(run)
    roles = dict(
        zip(("as_actor1", "as_actor2", "as_action"), COUNTRY_CODE_COLUMNS, strict=True)
    )
    role_flags = (
        (col(code_col) == col("country")).alias(role)
        for role, code_col in roles.items()
    )
    events = (
        stages.country_events()
        .select(*ARTICLE_KEY, "globaleventid", *role_flags)
        .distinct()
    )
    articles = events.groupBy(*ARTICLE_KEY).agg(
        count("*").alias("matched_events"),
        *(count_if(role).alias(role) for role in roles),
    )
    funnel = (
        with_document_counts(articles, stages.annotations())
        .groupBy("country")
        .agg(
            *(F.sum(name).alias(name) for name in ("matched_events", *roles)),
            count("*").alias("kept_events"),
            count_if(col("documents") == 0).alias("without_document"),
            count_if(col("documents") > 1).alias("with_several"),
            F.sum(extract_row_count()).alias("extract_rows"),
        )
    )
    return run.countries.join(funnel, "country", "left").fillna(0)

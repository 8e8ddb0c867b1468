"""Idempotent incremental loads. Each job can be interrupted and rerun without losing or duplicating rows."""

from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, trunc, when

from pressgauge.columns import BAR_KEY, COUNTRY_HOUR_KEY
from pressgauge.functions.times import encode_timestamp, parse_timestamp, within_days
from pressgauge.models.arrays import create_small_df
from pressgauge.operators.bars import upsert_downloads
from pressgauge.operators.hourly import (
    aggregate_fingerprinted_measures,
    diff_hourly_series,
)
from pressgauge.operators.news import (
    ARTICLE_KEY,
    explode_by_country,
    upsert_latest_events,
)
from pressgauge.operators.quality import WriteChecks
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.landing import LandingTable
from pressgauge.sources.merging import Layout
from pressgauge.sources.schemas import INGEST_DATE_COLUMN, NEWS_FEEDS
from pressgauge.sources.sizing import fingerprint_by_period
from pressgauge.sources.snapshots import parameters_folder_name


def land_news_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lands both news feeds by ingestion date, quarantines rows with unparseable timestamps, and returns daily counts.

    Only days that are missing, have any changed value, or are listed in ``reload_days`` are loaded. Other jobs can
    read the landed feeds by pointing their ``locations`` at ``landed/news_events`` and ``landed/news_docs``.
    """
    run = JobRun(spark, data_dir, settings)
    _land_feeds(run)
    return reduce(
        DataFrame.union, (_summarize_landed_days(run, table) for table in NEWS_FEEDS)
    )


def land_and_check_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lands both news feeds and counts missing values and unparseable timestamps in the rows written by this run.

    The counts are collected during the write, so a scheduled load can monitor each new day's data quality without an
    extra scan. Every landing job saves them to ``reports/landing_checks``.
    """
    return _land_feeds(JobRun(spark, data_dir, settings))


def upsert_price_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upserts the downloads in monthly batches into a table that holds the latest version of each bar.

    The oldest batch is replayed at the end to simulate a provider resend; the replay is a no-op.
    """
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table("current_bars", BAR_KEY, Layout.by_day("bar_time"))
    batches = list(_split_by_month(run.source("price_bars"), "fetched_at").values())
    for batch_df in (*batches, batches[0]):
        upsert_downloads(table, batch_df)
    return table.read()


def merge_latest_per_url(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upserts the latest event per country and article in monthly batches, then deletes rows older than the lookback.

    Each combination of country set and lookback length has its own table under ``latest_events``. The table records
    the fingerprints of its merged batches, so later runs merge only new or changed batches.
    """
    run = JobRun(spark, data_dir, settings)
    folder_name = parameters_folder_name(
        {"countries": run.countries_digest, "lookback_hours": settings.lookback_hours}
    )
    table = run.keyed_table(
        f"latest_events/{folder_name}", ARTICLE_KEY, Layout.by_hash("sourceurl")
    )
    batches = _split_by_month(
        run.source("news_events").drop(INGEST_DATE_COLUMN), "ingested_at"
    )
    for batch_id, events in batches.items():
        merged_ids = [
            merged_id
            for merged_id in table.notes.get("loads", [])
            if merged_id in batches
        ]
        if batch_id not in merged_ids:
            upsert_latest_events(
                table,
                explode_by_country(events, run.countries),
                loads=[*merged_ids, batch_id],
            )

    table.delete(col("dateadded") < encode_timestamp(settings.lookback.start))
    return table.read().select(
        "country",
        "globaleventid",
        "sourceurl",
        "dateadded",
        "ingested_at",
        "times_written",
    )


def refresh_hourly_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refreshes the stored hourly series and reports which hours were inserted, updated, deleted or unchanged.

    Only partitions with changed hours are rewritten. An hour can change long after it ends, when an event or annotation
    arrives late or a newer event supersedes one of its articles. If the table does not exist, it is first initialized
    with the series that a run one ``raw_expiry`` earlier would have produced.
    """
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table(
        "hourly_measures", COUNTRY_HOUR_KEY, Layout.by_day("news_hour")
    )
    if not table.exists():
        initial_as_of = settings.as_of - settings.raw_expiry
        lookback = replace(
            settings.lookback,
            as_of=initial_as_of,
            ingested_by=initial_as_of - timedelta(microseconds=1),
        )
        table.upsert(_build_fingerprinted_series(NewsStages(run, lookback)))

    diff_df = run.write(
        "reports/hourly_changes",
        diff_hourly_series(table.read(), _build_fingerprinted_series(NewsStages(run))),
    )
    changed_df = diff_df.filter("change <> 'keep'").drop("change", "old_event_count")
    table.upsert(changed_df, delete_if=col("event_count").isNull())
    return diff_df.drop("fingerprint")


def _land_feeds(run: JobRun) -> DataFrame:
    def land_feed(table: str) -> list[dict[str, object]]:
        checks, (_, encoded_time_col) = WriteChecks(table), NEWS_FEEDS[table]
        landing_table = LandingTable(run.store / f"landed/{table}", checks.watch)
        landing_table.land(
            run.source(table), encoded_time_col, run.settings.reload_days
        )
        return [{"source": table, **result} for result in checks.findings()]

    check_results = list(
        chain(*run.side_by_side(*(partial(land_feed, table) for table in NEWS_FEEDS)))
    )
    schema = "source string, check_name string, subject string, hits bigint"
    return run.write(
        "reports/landing_checks", create_small_df(run.spark, check_results, schema)
    )


def _summarize_landed_days(run: JobRun, table: str) -> DataFrame:
    id_col, encoded_time_col = NEWS_FEEDS[table]
    landing_table = LandingTable(run.store / f"landed/{table}")
    is_landed = col("outcome") == "landed"
    return (
        landing_table.read()
        .groupBy(lit(table).alias("source"), INGEST_DATE_COLUMN)
        .agg(
            count_if(is_landed).alias("landed_rows"),
            count_if(~is_landed).alias("rejected_rows"),
            count_distinct(when(is_landed, col(id_col))).alias("landed_ids"),
            parse_timestamp(F.min(when(is_landed, col(encoded_time_col)))).alias(
                "first_time"
            ),
            parse_timestamp(F.max(when(is_landed, col(encoded_time_col)))).alias(
                "last_time"
            ),
        )
    )


def _split_by_month(rows: DataFrame, arrival_col: str) -> dict[str, DataFrame]:
    """Splits rows into batches by calendar month of arrival, oldest first, keyed by month and content digest."""
    batches = {}
    for month, fingerprint in fingerprint_by_period(
        rows, trunc(col(arrival_col).cast("date"), "month")
    ).items():
        next_month = (month + timedelta(days=31)).replace(day=1)
        batches[f"{month:%Y-%m} {fingerprint.digest}"] = rows.filter(
            within_days(col(arrival_col), month, next_month)
        )
    return batches or {"empty": rows}


def _build_fingerprinted_series(stages: NewsStages) -> DataFrame:
    return aggregate_fingerprinted_measures(stages.articles(), stages.annotations())

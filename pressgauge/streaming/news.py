"""Streaming jobs for the event and annotation feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from pressgauge.columns import (
    COUNTRY_CODE_COLUMNS,
    COUNTRY_HOUR_KEY,
    NEWS_METRIC_COLUMNS,
)
from pressgauge.functions.entities import entity_list_columns
from pressgauge.functions.numbers import finite_or_null_columns
from pressgauge.functions.times import floor_hour, parse_timestamp
from pressgauge.functions.vectors import count_nonzero, sparse_checksum
from pressgauge.functions.wording import summary
from pressgauge.operators.embedding import EmbeddingStore
from pressgauge.operators.hourly import hourly_measures
from pressgauge.operators.keys import deduplicate_stream
from pressgauge.operators.news import (
    ARTICLE_KEY,
    EVENT_ORDER,
    explode_by_country,
    extract_row_count,
    parse_events,
)
from pressgauge.operators.totals import (
    MEASURE_INPUT_COLUMNS,
    TOTAL_COLUMNS,
    measures_from_totals,
    news_total_aggregates,
)
from pressgauge.plans.news.stages import STREAMED_SUMMARIES_TABLE, get_embedding_store
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from pressgauge.sources.merging import KeyedTable, Layout, anti_join_keys
from pressgauge.streaming.feeds import (
    process_available_batches,
    read_feed_stream,
    read_feed_streams,
)

# Retry queue of streamed summaries that have no embedding yet, with the number of later runs that retried each.
PENDING_SUMMARIES_TABLE = "live/summaries_without_vector"


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the six hourly measures per country over deduplicated raw events.

    No watermark is used, because events must be counted and duplicates dropped no matter how late they arrive.
    """
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table(
        "live/hourly_rollup", COUNTRY_HOUR_KEY, Layout.by_day("news_hour")
    )
    events_df = parse_events(read_feed_stream(run, "news_events"))
    events_df = deduplicate_stream(
        events_df.select(
            "globaleventid", "added_time", *COUNTRY_CODE_COLUMNS, *MEASURE_INPUT_COLUMNS
        ),
        "globaleventid",
    )
    hourly_df = hourly_measures(explode_by_country(events_df))
    process_available_batches(
        run,
        "hourly_rollup",
        hourly_df,
        "update",
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id=batch_id),
    )
    return table.read()


def stream_latest_per_url(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the latest event for each article URL, regardless of arrival order."""
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table(
        "live/latest_per_url", ["sourceurl"], Layout.by_hash("sourceurl")
    )
    events_df = read_feed_stream(run, "news_events").withColumns(
        finite_or_null_columns("avgtone")
    )
    value_columns = ("eventcode", "nummentions", "avgtone", "ingested_at")
    latest_df = (
        events_df.groupBy("sourceurl")
        .agg(_latest_event(*value_columns))
        .select("sourceurl", "event.*")
    )
    process_available_batches(
        run,
        "latest_per_url",
        latest_df,
        "update",
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id=batch_id),
    )
    return table.read().select(
        "globaleventid", "sourceurl", "dateadded", *value_columns
    )


def stream_hourly_news_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally maintain the study's exact hourly series from live feeds.

    The stream tracks each article's latest event per country and its annotation count. When either changes, the
    article's old contribution is subtracted from its hour and the new one is added, so superseded events are fully
    retracted and hours with no events left are deleted. Other articles in those hours are not re-aggregated.
    """
    run = JobRun(spark, data_dir, settings)
    articles_table = run.keyed_table(
        "live/articles", ARTICLE_KEY, Layout.by_hash("sourceurl")
    )
    series_table = run.keyed_table(
        "live/hourly_news_series", COUNTRY_HOUR_KEY, Layout.by_day("news_hour")
    )

    events_df, docs_df = read_feed_streams(run, "news_events", "news_docs")
    events_df = settings.lookback.select(events_df, "dateadded")
    docs_df = settings.lookback.select(docs_df, "gkg_date")
    events_df = explode_by_country(events_df, run.countries).withColumns(
        finite_or_null_columns("goldsteinscale", "avgtone")
    )
    docs_df = docs_df.select(
        col("documentidentifier").alias("sourceurl"), "gkgrecordid"
    ).filter("sourceurl IS NOT NULL")
    # Union annotations in as rows with a null country, so a single aggregation maintains both kinds of state.
    article_state_df = (
        events_df.unionByName(docs_df, allowMissingColumns=True)
        .groupBy(*ARTICLE_KEY)
        .agg(
            _latest_event(*MEASURE_INPUT_COLUMNS),
            count("gkgrecordid").alias("documents"),
        )
        .select(*ARTICLE_KEY, "documents", "event.*")
        .withColumn("news_hour", floor_hour(parse_timestamp(col("dateadded"))))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df, spark)
        # Update the series first, because its deltas depend on the articles table as it was before this batch.
        if not series_table.holds(batch_id):
            totals_df = _add_deltas_to_totals(
                _compute_hourly_deltas(
                    _build_article_changelog(articles_table, updates_df)
                ),
                series_table,
            )
            series_table.upsert(
                totals_df.withColumns(measures_from_totals()),
                delete_if=col("event_count") == 0,
                batch_id=batch_id,
            )
        articles_table.upsert(updates_df, batch_id=batch_id)

    process_available_batches(
        run, "hourly_news_series", article_state_df, "update", process_batch
    )
    return series_table.read().select(*COUNTRY_HOUR_KEY, *NEWS_METRIC_COLUMNS)


def stream_embed_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize annotations as they arrive and embed the summaries that are missing from the embedding store.

    A stream processes each row once, so summaries that fail to embed are queued in ``live/summaries_without_vector``
    and retried at the start of every later run. If the model is down, the stream stops and a restart replays the batch.
    """
    run = JobRun(spark, data_dir, settings)
    table = run.keyed_table(
        STREAMED_SUMMARIES_TABLE, ["gkgrecordid"], Layout.by_day("ingested_at")
    )
    docs_df = read_feed_stream(run, "news_docs").withColumns(entity_list_columns())
    embedding_store = get_embedding_store(run)
    summary_text = summary(parse_timestamp(col("gkg_date")).cast("date")).alias(
        "combined"
    )
    summaries_df = docs_df.select("gkgrecordid", "ingested_at", summary_text)
    pending_table = run.keyed_table(
        PENDING_SUMMARIES_TABLE, ["combined"], Layout.by_hash("combined")
    )
    _retry_pending_summaries(pending_table, embedding_store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = table.upsert(batch_df.distinct(), batch_id=batch_id)
        if embedding_store.add_missing(upserted_df, "combined", min_commits=1).failed:
            pending_table.upsert(
                embedding_store.lacking(upserted_df, "combined").withColumn(
                    "retries", lit(0)
                )
            )

    process_available_batches(run, "summaries", summaries_df, "append", process_batch)
    return embedding_store.attach(table.read(), "combined").select(
        "gkgrecordid",
        "combined",
        count_nonzero(col("embedding")).alias("nonzeros"),
        sparse_checksum(col("embedding")).alias("vector_moment"),
    )


def _retry_pending_summaries(
    pending_table: KeyedTable, embedding_store: EmbeddingStore
) -> None:
    """Retry embedding the pending summaries and remove those that now have an embedding from the queue."""
    if not pending_table.exists() or (pending_df := pending_table.read()).isEmpty():
        return
    embedding_store.add_missing(pending_df, "combined", min_commits=1)
    failed_df = embedding_store.lacking(pending_df, "combined").withColumn(
        "once_more", lit(1)
    )
    retry_counts_df = pending_df.join(failed_df, "combined", "left").selectExpr(
        "combined", "retries + once_more AS retries"
    )
    pending_table.upsert(retry_counts_df, delete_if=col("retries").isNull())


def _latest_event(*value_columns: str) -> Column:
    """Aggregate to the latest ``event`` struct. Using ``max`` allows map-side aggregation and ignores duplicates."""
    return F.max(struct(*EVENT_ORDER, *value_columns)).alias("event")


def _build_article_changelog(articles: KeyedTable, updates_df: DataFrame) -> DataFrame:
    """Return all rows of the changed URLs before the update (``sign`` -1) and after it (``sign`` 1)."""
    before_df = (
        materialize(articles.read(matching=updates_df.select("sourceurl")))
        if articles.exists()
        else updates_df.limit(0)
    )
    after_df = anti_join_keys(before_df, updates_df.select(*ARTICLE_KEY)).unionByName(
        updates_df
    )
    return before_df.withColumn("sign", lit(-1)).unionByName(
        after_df.withColumn("sign", lit(1))
    )


def _compute_hourly_deltas(articles: DataFrame) -> DataFrame:
    """Compute the change in each hour's totals from the before and after rows of the changed URLs."""
    # Each version of a URL has one row per country, plus one row with its annotation count.
    document_count = F.max("documents").over(Window.partitionBy("sourceurl", "sign"))
    events_df = articles.withColumn("documents", document_count).dropna(
        subset=list(COUNTRY_HOUR_KEY)
    )
    return events_df.groupBy(*COUNTRY_HOUR_KEY).agg(
        *news_total_aggregates(col("sign") * extract_row_count())
    )


def _add_deltas_to_totals(deltas_df: DataFrame, series_table: KeyedTable) -> DataFrame:
    if not series_table.exists():
        return deltas_df
    deltas_df = materialize(deltas_df)
    stored_df = series_table.read(matching=deltas_df.select(*COUNTRY_HOUR_KEY))
    stored_df = stored_df.select(
        *COUNTRY_HOUR_KEY, struct(*TOTAL_COLUMNS).alias("stored")
    )
    updated_totals = {
        name: (col(name) + coalesce(f"stored.{name}", lit(0))).cast(
            deltas_df.schema[name].dataType
        )
        for name in TOTAL_COLUMNS
    }
    return (
        deltas_df.join(stored_df, list(COUNTRY_HOUR_KEY), "left")
        .withColumns(updated_totals)
        .drop("stored")
    )

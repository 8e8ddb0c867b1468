"""Join the event stream with the annotation stream, regardless of arrival order.

A stream-stream join needs watermarks to bound its state, and watermarks drop late data. Instead, previously seen rows
are stored in a table. Each micro-batch reads only the date partitions adjacent to its own rows, so no data is dropped
and the cost per batch does not grow with the stream's history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from pressgauge.functions.times import EPOCH, seconds_between, time_literal
from pressgauge.operators.keys import TILE_ROWS, tiled_join
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize
from pressgauge.sources.merging import Layout
from pressgauge.streaming.feeds import process_available_batches, read_feed_streams

# Maximum difference in ingestion time for an event and an annotation to match.
MATCH_WINDOW = timedelta(hours=24)
DOCUMENT_COLUMNS = ("gkgrecordid", "sourcecommonname", "v2themes")


def stream_match_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join events to annotations with the same URL that were ingested within a day, in either order.

    A match is appended by the micro-batch that contains the later of its two rows. Duplicate rows are ignored.
    """
    run = JobRun(spark, data_dir, settings)
    candidates_table = run.keyed_table(
        "live/match_candidates",
        ["globaleventid", "gkgrecordid"],
        Layout.by_day("ingested_at"),
    )
    matches_table = run.table("live/matches")
    events_df, docs_df = read_feed_streams(run, "news_events", "news_docs")
    events_df = events_df.select("sourceurl", "ingested_at", "globaleventid")
    docs_df = docs_df.select(
        col("documentidentifier").alias("sourceurl"), "ingested_at", *DOCUMENT_COLUMNS
    )
    arrivals_df = events_df.unionByName(docs_df, allowMissingColumns=True).filter(
        "sourceurl IS NOT NULL"
    )

    def process_batch(batch_df: DataFrame, number: int) -> None:
        ingested_at = col("ingested_at")
        window_dates = sequence(
            (ingested_at - lit(MATCH_WINDOW)).cast("date"),
            (ingested_at + lit(MATCH_WINDOW)).cast("date"),
        )
        dates_df = materialize(
            batch_df.select(explode(window_dates).alias("ingested_at")).distinct(),
            spark,
        )
        new_df = (
            _deduplicate_arrivals(batch_df, candidates_table.read_parts(like=dates_df))
            if candidates_table.exists()
            else batch_df.distinct()
        )
        candidates_table.upsert(
            new_df.withColumn("batch_no", lit(number)), batch_id=number
        )
        matches_df = matches_of_batch(
            candidates_table.read_parts(like=dates_df), number
        ).withColumn("batch_no", lit(number))
        matches_table.replace_partitions(matches_df, ["batch_no"], [number])

    process_available_batches(run, "matches", arrivals_df, "append", process_batch)
    return matches_table.read().drop("batch_no")


def matches_of_batch(
    seen: DataFrame, number: int, slice_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the event-annotation matches in ``seen`` whose later row has the given ``batch_no``.

    The join key includes a flag for new events. New annotations join to both new and old events, while old annotations
    join only to new events, so two old rows are never joined again.
    """
    # The join key includes a time bucket, so rows of a long-lived URL are compared only with rows close in time.
    # An event's match window overlaps exactly two buckets.
    window_seconds = int(MATCH_WINDOW.total_seconds())
    epoch_seconds = seconds_between(time_literal(EPOCH), col("ingested_at"))
    time_bucket, window_start_bucket = (
        floor((epoch_seconds - offset) / (2 * window_seconds))
        for offset in (0, window_seconds)
    )
    is_new = col("batch_no") == number

    events_df = seen.filter("globaleventid IS NOT NULL").select(
        "sourceurl",
        explode(array(window_start_bucket, window_start_bucket + 1)).alias("span"),
        is_new.alias("new_event"),
        col("ingested_at").alias("event_time"),
        "globaleventid",
    )
    docs_df = seen.filter("gkgrecordid IS NOT NULL").select(
        "sourceurl",
        time_bucket.alias("span"),
        explode(when(is_new, lit([True, False])).otherwise(lit([True]))).alias(
            "new_event"
        ),
        col("ingested_at").alias("doc_time"),
        *DOCUMENT_COLUMNS,
    )
    event_time = col("event_time")
    doc_time = col("doc_time")
    return (
        tiled_join(docs_df, events_df, ["sourceurl", "span", "new_event"], slice_rows)
        .filter(F.abs(doc_time - event_time) <= lit(MATCH_WINDOW))
        .withColumn("gap_seconds", seconds_between(event_time, doc_time))
        .select(
            "globaleventid",
            "gkgrecordid",
            "sourceurl",
            "sourcecommonname",
            "v2themes",
            "gap_seconds",
        )
    )


def _deduplicate_arrivals(arrivals_df: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate incoming rows and drop those already in ``seen``. Both steps share one shuffle on the IDs."""
    dedup_key = concat_ws(
        " ", coalesce(col("globaleventid").cast("string"), lit("")), "gkgrecordid"
    ).alias("_ids")
    deduplicated_df = arrivals_df.select(dedup_key, "*").repartition("_ids").distinct()
    return deduplicated_df.join(seen.select(dedup_key), "_ids", "left_anti").drop(
        "_ids"
    )

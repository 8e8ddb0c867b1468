"""Count mentions of persons, organizations, locations and themes in articles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from pressgauge.functions.entities import (
    ENTITY_SOURCE_COLUMNS,
    extract_nonempty_entity_names,
)
from pressgauge.functions.numbers import total
from pressgauge.functions.times import week_start
from pressgauge.operators.keys import salted_join
from pressgauge.operators.news import with_document_counts
from pressgauge.operators.totals import MEAN_COLUMNS


def extract_name_lists(
    docs: DataFrame, kinds: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per annotation row and ``kind``, with its non-empty ``names`` array and the passthrough columns."""
    kind_structs = (
        struct(
            lit(kind).alias("kind"), extract_nonempty_entity_names(kind).alias("names")
        )
        for kind in kinds
    )
    return docs.select(*passthrough_cols, inline(array(*kind_structs)))


def count_mentions(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Count mentions, documents and distinct hosts for each entity kind and name."""
    name_lists = extract_name_lists(
        docs.dropDuplicates(["gkgrecordid"]), kinds, "sourcecommonname"
    )
    # Count the full list for mentions and the deduplicated list for documents, to avoid shuffling record IDs.
    list_variants = array(
        struct(lit(True).alias("whole"), "names"),
        struct(lit(False).alias("whole"), array_distinct("names").alias("names")),
    )
    by_host = (
        name_lists.select("kind", "sourcecommonname", inline(list_variants))
        .select("kind", "sourcecommonname", "whole", explode("names").alias("name"))
        .groupBy("kind", "name", "sourcecommonname")
        .agg(
            count_if("whole").alias("mentions"),
            count_if(~col("whole")).alias("documents"),
        )
    )
    return by_host.groupBy("kind", "name").agg(
        F.sum("mentions").alias("mention_count"),
        F.sum("documents").alias("document_count"),
        count("sourcecommonname").alias("host_count"),
    )


def explode_event_entities(
    events: DataFrame, docs: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return one row per event, annotation of its URL, ``kind`` and distinct ``name`` in that annotation.

    Entity lists are joined before they are parsed and exploded, which shuffles far less data. Only events with
    multiple annotations can have duplicate names, so only those keep their ID, as ``repeating_event``. All other
    events can be partially aggregated before the next shuffle.
    """
    multi_doc_event_id = when(col("documents") > 1, col("globaleventid"))
    events = (
        with_document_counts(events, docs)
        .withColumn("repeating_event", multi_doc_event_id)
        .drop("documents", "globaleventid")
    )
    passthrough_cols = events.drop("sourceurl").columns
    source_cols = dict.fromkeys(ENTITY_SOURCE_COLUMNS[kind] for kind in kinds)
    annotations = docs.select(
        col("documentidentifier").alias("sourceurl"), *source_cols
    ).dropna(subset="sourceurl")
    name_lists = extract_name_lists(
        salted_join(events, annotations, ["sourceurl"], "inner"),
        kinds,
        *passthrough_cols,
    )
    return name_lists.select(
        *passthrough_cols, "kind", explode(array_distinct("names")).alias("name")
    )


def rank_weekly_entities(
    events: DataFrame, docs: DataFrame, kinds: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` entity names by event count for each country, week and kind."""
    week = week_start(col("added_time")).alias("week_start")
    dated_events = events.filter("added_time IS NOT NULL").select(
        "country", week, "globaleventid", "sourceurl"
    )
    group_keys = ("country", "week_start", "kind")
    event_count = expr(
        "count_if(repeating_event IS NULL) + count(DISTINCT repeating_event) AS event_count"
    )
    counts = (
        explode_event_entities(dated_events, docs, kinds)
        .groupBy(*group_keys, "name")
        .agg(event_count)
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("event_count"), "name")
    )
    return counts.select(
        *group_keys, rank.alias("entity_rank"), "name", "event_count"
    ).filter(col("entity_rank") <= top_n)


def aggregate_daily_themes(events: DataFrame, docs: DataFrame) -> DataFrame:
    """Aggregate event count, share of daily events, mentions, tone and Goldstein score by country, day and theme."""
    day_keys = ("country", "news_date")
    dated_events = events.filter("added_time IS NOT NULL").withColumn(
        "news_date", col("added_time").cast("date")
    )
    measures = {
        "events": lit(1),
        "mentions": col("nummentions"),
        **{name: col(name) for name in MEAN_COLUMNS.values()},
        **{
            f"has_{name}": col(name).isNotNull().cast("int")
            for name in MEAN_COLUMNS.values()
        },
    }
    deduplicated_aggs = (
        when(col("repeating_event").isNull(), F.sum(measure))
        .otherwise(F.max(measure))
        .alias(name)
        for name, measure in measures.items()
    )
    themes = (
        explode_event_entities(dated_events, docs, ["theme"])
        .groupBy(*day_keys, col("name").alias("theme"), "repeating_event")
        .agg(*deduplicated_aggs)
        .groupBy(*day_keys, "theme")
        .agg(
            F.sum("events").alias("event_count"),
            total(col("mentions")).alias("total_mentions"),
            *(
                try_divide(F.sum(name), F.sum(f"has_{name}")).alias(mean_col)
                for mean_col, name in MEAN_COLUMNS.items()
            ),
        )
    )
    event_share = (col("event_count") / col("count")).alias("event_share")
    return themes.join(dated_events.groupBy(*day_keys).count(), list(day_keys)).select(
        *day_keys,
        "theme",
        "event_count",
        event_share,
        "total_mentions",
        "avg_tone",
        "avg_goldstein",
    )

"""Jobs that analyze the persons, organizations, locations and themes mentioned in articles."""

from pyspark.sql import DataFrame, SparkSession

from pressgauge.functions.entities import (
    ENTITY_SOURCE_COLUMNS,
    extract_nonempty_entity_names,
    entity_list_columns,
)
from pressgauge.operators import mentions, sketches
from pressgauge.plans.news.stages import NewsStages
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.files import materialize

TOP_N_ENTITIES = 10
MIN_FREQUENT_SHARE = 0.001


def document_entity_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parses each annotation's delimited entity fields into the four short, deduplicated lists used in summaries."""
    list_cols = (column.alias(name) for name, column in entity_list_columns().items())
    return (
        JobRun(spark, data_dir, settings)
        .source("news_docs")
        .select("gkgrecordid", *list_cols)
        .distinct()
    )


def entity_mention_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lists all entities with their mention, annotation and host counts."""
    return mentions.count_mentions(
        JobRun(spark, data_dir, settings).source("news_docs"),
        list(ENTITY_SOURCE_COLUMNS),
    )


def top_entities_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lists the top ten persons, organizations, locations and themes by event count, per country and week."""
    stages = NewsStages(JobRun(spark, data_dir, settings))
    entity_types = ("person", "organization", "location", "theme")
    return mentions.rank_weekly_entities(
        stages.articles(), stages.annotations(), entity_types, TOP_N_ENTITIES
    )


def daily_theme_tone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregates event count, event share, coverage, tone and impact per country, theme and day."""
    stages = NewsStages(JobRun(spark, data_dir, settings))
    measure_cols = ("nummentions", "avgtone", "goldsteinscale")
    articles = stages.articles().select(
        "country", "sourceurl", "globaleventid", "added_time", *measure_cols
    )
    return mentions.aggregate_daily_themes(materialize(articles), stages.annotations())


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Finds the most frequent persons, organizations and themes (heavy hitters) without counting the rare ones."""
    docs = (
        JobRun(spark, data_dir, settings)
        .source("news_docs")
        .dropDuplicates(["gkgrecordid"])
    )
    entity_lists = docs.select(
        *(
            extract_nonempty_entity_names(kind).alias(kind)
            for kind in ("person", "organization", "theme")
        )
    )
    return sketches.find_frequent_names(entity_lists, MIN_FREQUENT_SHARE)

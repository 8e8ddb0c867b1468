"""Jobs on the full event feed, with no lookback filter and no deduplication by article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from pressgauge.columns import COUNTRY_HOUR_KEY
from pressgauge.functions.wording import CLASS_LABELS, event_description_columns
from pressgauge.operators import sketches
from pressgauge.operators.hourly import with_news_hour
from pressgauge.operators.news import explode_by_country, parse_events
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings

CONFLICT_CLASSES = (3, 4)


def describe_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maps each event's tone, impact and class to text labels, and fills in blank codes and actors."""
    description_cols = (
        column.alias(name) for name, column in event_description_columns().items()
    )
    return _read_deduplicated_events(JobRun(spark, data_dir, settings)).select(
        "globaleventid", *description_cols
    )


def hourly_event_class_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Counts events by class per country and hour, with the conflict share among events of a known class."""
    events = explode_by_country(
        with_news_hour(
            parse_events(_read_deduplicated_events(JobRun(spark, data_dir, settings)))
        )
    )
    event_class = col("quadclass")
    known_count = count_if(event_class.isin(*CLASS_LABELS))
    class_columns = {
        code: label.lower().replace(" ", "_") for code, label in CLASS_LABELS.items()
    }
    return events.groupBy(*COUNTRY_HOUR_KEY).agg(
        *(
            count_if(event_class == code).alias(name)
            for code, name in class_columns.items()
        ),
        (count("*") - known_count).alias("unknown_class"),
        try_divide(count_if(event_class.isin(*CONFLICT_CLASSES)), known_count).alias(
            "conflict_share"
        ),
    )


def approx_country_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimates distinct article and actor counts per country by day, by month and overall.

    The result shows which countries have enough news for a study.
    """
    events = parse_events(JobRun(spark, data_dir, settings).source("news_events"))
    country_events = explode_by_country(
        events.withColumn("day", col("added_time").cast("date")).dropna(subset="day")
    )
    return sketches.approx_distinct_by_period(
        country_events,
        ["country"],
        "day",
        articles=["sourceurl"],
        actors=["actor1name", "actor2name"],
    )


def approx_news_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimates tone, impact and mention quantiles per action country, for validating the band thresholds."""
    events = _read_deduplicated_events(
        JobRun(spark, data_dir, settings)
    ).withColumnRenamed("actiongeo_countrycode", "country")
    events_with_country = events.filter(col("country") != "")
    return sketches.approx_quantiles(
        events_with_country, ["country"], ["avgtone", "goldsteinscale", "nummentions"]
    )


def _read_deduplicated_events(run: JobRun) -> DataFrame:
    return run.source("news_events").dropDuplicates(["globaleventid"])

"""Data quality reports on the raw sources, to review before relying on a study."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pressgauge.operators.quality import (
    MONITORED_COLUMNS,
    compute_arrival_delays,
    run_source_checks,
)
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.schemas import NEWS_FEEDS

logger = logging.getLogger(__name__)


def validate_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Counts duplicates, missing values, unparseable timestamps and overfull hours in the three raw sources.

    Raises an error naming the column if a required one is missing, and logs a warning for each empty source.
    """
    run = JobRun(spark, data_dir, settings)
    checks = {
        table: run_source_checks(run.source(table), table)
        for table in MONITORED_COLUMNS
    }
    report = run.write("reports/source_checks", _union_source_reports(checks))
    for row in report.filter("check_name = 'rows' AND hits = 0").take(len(checks)):
        logger.warning("The source %s is empty", row["source"])
    return report


def late_arrival_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reports news arrival delays per day, which show when an hour's data can be considered complete."""
    run = JobRun(spark, data_dir, settings)
    return _union_source_reports(
        {
            table: compute_arrival_delays(run.source(table), table)
            for table in NEWS_FEEDS
        }
    )


def _union_source_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(lit(table).alias("source"), "*") for table, df in reports.items()),
    )

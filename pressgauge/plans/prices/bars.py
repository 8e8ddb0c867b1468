"""Jobs that convert bars between UTC and exchange local time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pressgauge.columns import BAR_KEY, OHLCV_COLUMNS
from pressgauge.functions.times import time_literal
from pressgauge.operators.bars import (
    MAX_UTC_OFFSET,
    get_latest_bars,
    with_exchange_time,
    resample_to_utc_hours,
)
from pressgauge.plans.run import JobRun
from pressgauge.settings import DEFAULT_SETTINGS, Settings


def bars_in_exchange_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Loads the bars whose exchange local time falls within the lookback window."""
    start = settings.lookback.start
    end = settings.as_of
    # The exact bounds apply to a derived column, so push a wider filter on the stored timestamp down to the scan.
    scan_filter = col("bar_time").between(
        time_literal(start - MAX_UTC_OFFSET), time_literal(end + MAX_UTC_OFFSET)
    )
    bars = with_exchange_time(
        get_latest_bars(
            JobRun(spark, data_dir, settings).source("price_bars").filter(scan_filter)
        )
    )
    in_range = (col("local_time") >= time_literal(start)) & (
        col("local_time") < time_literal(end)
    )
    return bars.filter(in_range).select(
        *BAR_KEY, "local_time", "utc_offset_minutes", *OHLCV_COLUMNS
    )


def intraday_bars_to_utc_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resamples sub-hourly bars from exchange local time to UTC hours to align them with the hourly news."""
    return resample_to_utc_hours(
        JobRun(spark, data_dir, settings).source("intraday_bars")
    )

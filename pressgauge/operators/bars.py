"""Price bar deduplication, exchange time zone conversion and upserts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
)

from pressgauge.columns import BAR_KEY, PRICE_COLUMNS, OHLCV_COLUMNS
from pressgauge.functions.numbers import finite_or_null_columns, total
from pressgauge.functions.times import floor_hour, seconds_between
from pressgauge.operators.keys import get_latest_records
from pressgauge.sources.files import materialize
from pressgauge.sources.merging import KeyedTable

# The non-key columns of a downloaded bar.
DOWNLOAD_COLUMNS = (*OHLCV_COLUMNS, "exchange_zone", "fetched_at")
# IANA names that Spark accepts although the JVM does not list them.
UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")
MAX_UTC_OFFSET = timedelta(hours=18)


def get_latest_bars(
    downloads_df: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest download of each bar in each series, with non-finite prices set to null."""
    return get_latest_records(
        downloads_df, [*keys, "bar_time"], "fetched_at"
    ).withColumns(finite_or_null_columns(*PRICE_COLUMNS))


def with_exchange_time(bars_df: DataFrame) -> DataFrame:
    """Add ``local_time`` and ``utc_offset_minutes``, dropping bars with an unknown time zone."""
    is_known_zone = _has_known_zone(bars_df.sparkSession)
    local_time = when(
        is_known_zone, convert_timezone(lit("UTC"), col("exchange_zone"), "bar_time")
    )
    offset = (seconds_between(col("bar_time"), col("local_time")) / 60).cast("int")
    return (
        bars_df.filter(is_known_zone)
        .withColumn("local_time", local_time)
        .withColumn("utc_offset_minutes", offset)
    )


def resample_to_utc_hours(local_bars_df: DataFrame) -> DataFrame:
    """Resample bars in exchange-local time to one bar per symbol and UTC hour.

    An ambiguous local time (DST overlap) resolves to the earlier instant, and a nonexistent one (DST gap) uses the
    offset from before the transition. If timestamps tie, the lower price is used for the hour's open or close.
    """
    is_known_zone = _has_known_zone(local_bars_df.sparkSession)
    bars_df = (
        local_bars_df.filter(is_known_zone)
        .withColumns(finite_or_null_columns(*PRICE_COLUMNS))
        .distinct()
    )
    bars_df = bars_df.withColumn(
        "utc_time", convert_timezone(col("exchange_zone"), lit("UTC"), "local_time")
    )

    def with_timestamp(price: Column) -> Column:
        return when(price.isNotNull(), struct("utc_time", price.alias("price")))

    return bars_df.groupBy("symbol", floor_hour(col("utc_time")).alias("utc_hour")).agg(
        F.min(with_timestamp(col("open_price")))["price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        (-F.max(with_timestamp(-col("close_price")))["price"]).alias("close_price"),
        total(col("volume")).alias("volume"),
        count("*").alias("bar_count"),
    )


def as_price_bars(hourly_df: DataFrame) -> DataFrame:
    """Convert :func:`resample_to_utc_hours` output to the ``price_bars`` schema; ``fetched_at`` is the hour's end."""
    return hourly_df.selectExpr(
        "symbol",
        "utc_hour AS bar_time",
        *OHLCV_COLUMNS,
        "'UTC' AS exchange_zone",
        "utc_hour + INTERVAL 1 HOUR AS fetched_at",
    )


def upsert_downloads(table: KeyedTable, downloads_df: DataFrame) -> DataFrame:
    """Upsert a batch of downloads into a table keyed by symbol and bar time, and return the changed rows.

    A download replaces the entire stored bar, and only if it is newer. ``first_fetched_at`` keeps the earliest fetch
    time. The upsert is therefore idempotent, and batches may arrive in any order.
    """
    incoming_df = (
        downloads_df.withColumns(finite_or_null_columns(*PRICE_COLUMNS))
        .groupBy(*BAR_KEY)
        .agg(
            max_by(struct(*DOWNLOAD_COLUMNS), "fetched_at").alias("download"),
            F.min("fetched_at").alias("earliest"),
        )
    )
    if table.exists():
        incoming_df = materialize(incoming_df)
        stored = col("stored")
        is_newer = stored.isNull() | (col("download.fetched_at") > stored["fetched_at"])
        stored_download = struct(
            *(stored[name].alias(name) for name in DOWNLOAD_COLUMNS)
        )
        incoming_df = (
            table.with_stored(incoming_df)
            .filter(is_newer | (col("earliest") < stored["first_fetched_at"]))
            .withColumn(
                "download", when(is_newer, col("download")).otherwise(stored_download)
            )
            .withColumn("earliest", least("earliest", stored["first_fetched_at"]))
        )
    changed_df = incoming_df.select(
        *BAR_KEY, "download.*", col("earliest").alias("first_fetched_at")
    )
    return table.upsert(changed_df)


def _has_known_zone(spark: SparkSession) -> Column:
    """Check that ``exchange_zone`` is an exact IANA name. Spark itself accepts offsets and fails on invalid zones."""
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones = [
        zone
        for zone in (*jvm_zones, *UNLISTED_ZONES)
        if not zone.startswith("SystemV/")
    ]
    return expr(f"exchange_zone IN ({', '.join(map(repr, zones))})")

"""Landing tables for news feeds, partitioned by ingestion date, with a quarantine for invalid timestamps."""

import math
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, spark_partition_id, when, xxhash64

from pressgauge.functions.times import parse_timestamp, within_days
from pressgauge.sources.files import Folder
from pressgauge.sources.schemas import INGEST_DATE_COLUMN
from pressgauge.sources.sizing import ContentFingerprint, fingerprint_by_period
from pressgauge.sources.tables import Table

# Long backfills are committed in batches of this many days, so an interruption loses at most one batch.
DAYS_PER_COMMIT = 62
# A day with more rows than this is salted to split its write across tasks.
DAY_SLICE_ROWS = 50_000


class LandingTable:
    """A feed partitioned by ingestion date. Loading a day overwrites its partition.

    ``observe`` is applied to each load's DataFrame just before it is written, and must not modify the rows.
    """

    def __init__(
        self, folder: Folder, observe: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self._table = Table(folder)
        self._watch = observe

    def exists(self) -> bool:
        return "days" in self._table.notes

    def land(
        self,
        feed_df: DataFrame,
        time_column: str,
        reload: Iterable[date] = (),
        days_per_commit: int = DAYS_PER_COMMIT,
    ) -> list[date]:
        """Load the days that are new, have changed or are listed in ``reload``, and return those days."""
        fingerprints = fingerprint_by_period(feed_df, col("ingested_at").cast("date"))
        stored_digests = self._table.notes.get("days", {})
        reload_days = set(reload)
        days_to_load = [
            day
            for day, fp in fingerprints.items()
            if day in reload_days or stored_digests.get(day.isoformat()) != fp.digest
        ]
        for start in range(0, len(days_to_load), days_per_commit):
            self._load(
                feed_df,
                time_column,
                {
                    day: fingerprints[day]
                    for day in days_to_load[start : start + days_per_commit]
                },
            )
        if not self.exists():
            self._load(feed_df, time_column, {})
        return days_to_load

    def read(self) -> DataFrame:
        """Read both landed and rejected rows, distinguished by the ``outcome`` column."""
        return self._table.read()

    def landed(self) -> DataFrame:
        """Read the accepted rows. Filtering on ``ingest_date`` prunes partitions."""
        return self.read().filter("outcome = 'landed'").drop("outcome", "reason")

    def quarantine(self) -> DataFrame:
        """Read the rejected rows with their rejection ``reason``."""
        return self.read().filter("outcome = 'rejected'").drop("outcome")

    def _load(
        self, feed_df: DataFrame, time_column: str, days: dict[date, ContentFingerprint]
    ) -> None:
        if days:
            feed_df = feed_df.filter(
                within_days(
                    col("ingested_at"), min(days), max(days) + timedelta(days=1)
                )
            )
        df = (
            feed_df.withColumn("reason", _rejection_reason(col(time_column)))
            .withColumn(INGEST_DATE_COLUMN, col("ingested_at").cast("date"))
            .withColumn(
                "outcome", when(col("reason").isNull(), "landed").otherwise("rejected")
            )
            .filter(col(INGEST_DATE_COLUMN).isin([day.isoformat() for day in days]))
            .withColumn("_slice", _day_partition_salt(days, feed_df.columns))
            .hint("rebalance", INGEST_DATE_COLUMN, "_slice")
            .drop("_slice")
        )
        digests = self._table.notes.get("days", {}) | {
            day.isoformat(): fp.digest for day, fp in days.items()
        }
        self._table.replace_partitions(
            self._watch(df), (INGEST_DATE_COLUMN, "outcome"), days, days=digests
        )


def _day_partition_salt(
    days: dict[date, ContentFingerprint], columns: list[str]
) -> Column:
    """Return a salt that keeps a small day in one file and splits a large day by row count.

    Byte size is a poor measure of volume when many rows are duplicates.
    """
    map_entries = ", ".join(
        f"DATE '{day}', {math.ceil(fp.rows / DAY_SLICE_ROWS)}"
        for day, fp in days.items()
    )
    num_salts = expr(
        f"CAST(map({map_entries}) AS map<date, int>)[{INGEST_DATE_COLUMN}]"
    )
    return pmod(xxhash64(spark_partition_id(), *columns), num_salts)


def _rejection_reason(raw_timestamp: Column) -> Column:
    wrong_length = raw_timestamp.isNull() | ~raw_timestamp.between(10**13, 10**14 - 1)
    return when(wrong_length, "not_14_digits").when(
        parse_timestamp(raw_timestamp).isNull(), "impossible_time"
    )

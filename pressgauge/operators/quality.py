"""Data quality checks on the raw sources: missing values, duplicates, unparseable times and ingestion delays."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    xxhash64,
)

from pressgauge.functions.numbers import finite_or_null
from pressgauge.functions.times import (
    floor_hour,
    seconds_between,
    parse_date,
    parse_timestamp,
)
from pressgauge.sources.schemas import NEWS_FEEDS, SCHEMAS

# Columns where missing values degrade a study's results.
MONITORED_COLUMNS = {
    "news_events": (
        "sqldate",
        "eventcode",
        "avgtone",
        "goldsteinscale",
        "quadclass",
        "actor1name",
        "actor2name",
        "nummentions",
        "numsources",
        "numarticles",
        "sourceurl",
    ),
    "news_docs": (
        "v2persons",
        "v2organizations",
        "v2locations",
        "v2themes",
        "documentidentifier",
    ),
    "price_bars": ("close_price",),
}
TIME_PARSERS = {
    "dateadded": parse_timestamp,
    "gkg_date": parse_timestamp,
    "sqldate": parse_date,
}
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


class WriteChecks:
    """Counts a table's missing values and unparseable times during a write, without an extra scan.

    These are the row-level checks of :func:`run_source_checks`.
    """

    def __init__(self, table: str):
        self._checks = _build_row_checks(table)
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach an observation to ``df``. Write the result next: in the write stage, retried tasks count only once."""
        self._observations.append(Observation())
        return df.observe(
            self._observations[-1],
            *(
                count_expr.alias(" ".join(key))
                for key, count_expr in self._checks.items()
            ),
        )

    def findings(self) -> list[dict[str, object]]:
        """Return the total ``hits`` for each ``check_name`` and ``subject`` across all observed writes."""
        observed_metrics = [observation.get for observation in self._observations]
        return [
            {
                "check_name": check,
                "subject": subject,
                "hits": sum(
                    metrics[f"{check} {subject}"] for metrics in observed_metrics
                ),
            }
            for check, subject in self._checks
        ]


def run_source_checks(df: DataFrame, table: str) -> DataFrame:
    """Run the quality checks for a raw table, returning the number of ``hits`` per ``check_name`` and ``subject``."""
    checks = {
        **_build_row_checks(table),
        ("copies", "*"): count("*") - count_distinct(*_fingerprint(table)),
    }
    return (
        _aggregate_checks(df, checks).union(_count_duplicate_hours(df))
        if table == "price_bars"
        else _aggregate_checks(df, checks)
    )


def compute_arrival_delays(feed: DataFrame, table: str) -> DataFrame:
    """Count a feed's distinct rows per news date by ingestion delay: early, on time or late."""
    id_col, encoded_time_col = NEWS_FEEDS[table]
    deduplicated = (
        feed.select(
            id_col, parse_timestamp(col(encoded_time_col)).alias("time"), "ingested_at"
        )
        .dropna()
        .distinct()
    )
    delays = deduplicated.select(
        col("time").cast("date").alias("news_date"),
        seconds_between(col("time"), col("ingested_at")).alias("delay"),
    )
    delay = col("delay")
    return delays.groupBy("news_date").agg(
        count("*").alias("row_count"),
        count_if(delay < -SECONDS_PER_DAY).alias("far_ahead"),
        count_if(delay.between(-SECONDS_PER_DAY, -1)).alias("ahead"),
        count_if(delay.between(0, SECONDS_PER_HOUR)).alias("within_hour"),
        count_if(delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY)).alias(
            "within_day"
        ),
        count_if(delay > SECONDS_PER_DAY).alias("later"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _build_row_checks(table: str) -> dict[tuple[str, str], Column]:
    schema = SCHEMAS[table]
    checks = {("rows", "*"): count("*")}
    for name in MONITORED_COLUMNS[table]:
        checks["missing", name] = count_if(_is_missing(col(name), schema[name]))
    for name in sorted(TIME_PARSERS.keys() & schema.keys()):
        checks["bad_time", name] = count(name) - count(TIME_PARSERS[name](col(name)))
    if table == "price_bars":
        checks["zero", "close_price"] = count_if(col("close_price") == 0)
    return checks


def _fingerprint(table: str) -> list[Column]:
    """Return a 128-bit row hash as two columns, so duplicates can be counted without shuffling the row's text.

    ``xxhash64`` skips nulls, so a null flag for each column is hashed as well.
    """
    hash_inputs = [
        expr for name in SCHEMAS[table] for expr in (col(name).isNull(), col(name))
    ]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]


def _is_missing(value: Column, data_type: str) -> Column:
    if data_type == "double":
        return finite_or_null(value).isNull()
    return value.isNull() | (value == "") if data_type == "string" else value.isNull()


def _count_duplicate_hours(bars: DataFrame) -> DataFrame:
    has_multiple_bars = (F.min("bar_time") < F.max("bar_time")).alias("crowded")
    symbol_hours = bars.groupBy("symbol", floor_hour(col("bar_time"))).agg(
        has_multiple_bars
    )
    return _aggregate_checks(
        symbol_hours, {("crowded_hour", "bar_time"): count_if("crowded")}
    )


def _aggregate_checks(
    df: DataFrame, checks: dict[tuple[str, str], Column]
) -> DataFrame:
    check_structs = (
        struct(
            lit(check).alias("check_name"),
            lit(subject).alias("subject"),
            count_expr.alias("hits"),
        )
        for (check, subject), count_expr in checks.items()
    )
    return df.agg(array(*check_structs).alias("checks")).select(inline("checks"))

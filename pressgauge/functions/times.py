"""Date and timestamp expressions.

Timestamps are ``timestamp_ntz`` values in UTC. No expression here depends on the session time zone, so
results are the same wherever a job runs.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    try_make_timestamp_ntz,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def within_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in ``[start_date, end_date)``, in a form that supports predicate pushdown."""
    start, stop = (
        time_literal(datetime(day.year, day.month, day.day))
        for day in (start_date, end_date)
    )
    return (timestamp >= start) & (timestamp < stop)


def encode_timestamp(timestamp: datetime) -> int:
    """Encode a timestamp as a ``yyyyMMddHHmmss`` integer, the format used by the news feeds."""
    return int(timestamp.strftime("%Y%m%d%H%M%S"))


def parse_timestamp(packed: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` integer, returning null for a wrong digit count or an invalid timestamp."""
    year, *rest = (
        call_function("div", packed, lit(10**exponent)) for exponent in (10, 8, 6, 4, 2)
    )
    second = packed % 100
    parts = [year.cast("int"), *((part % 100).cast("int") for part in rest), second]
    # Reject second 60, which Spark would roll over to the next minute.
    return when(
        packed.between(10**13, 10**14 - 1) & (second < 60),
        try_make_timestamp_ntz(*parts),
    )


def parse_date(packed: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer, returning null for a wrong digit count or an invalid date."""
    year, month = (
        call_function("div", packed, lit(10**exponent)) for exponent in (4, 2)
    )
    parts = [part.try_cast("int") for part in (year, month % 100, packed % 100)]
    midnight = try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0))
    return when(packed.between(10**7, 10**8 - 1), midnight.cast("date"))


def floor_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts to the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return day of week (Monday is 0), month and hour expressions, keyed by column name."""
    day = timestamp.cast("date")
    return {"day_of_week": weekday(day), "month": F.month(day), "hour": hour(timestamp)}

"""Express a study's filters as predicates that a connector can push down to its warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pressgauge.columns import COUNTRY_CODE_COLUMNS
from pressgauge.operators.news import MAX_LISTED_COUNTRIES
from pressgauge.sources.sizing import collect_bounded

# Above this many symbols, push down a range predicate instead of an IN list, then filter with a semi join.
MAX_LISTED_SYMBOLS = 20_000

# Reads the rows of one table that match any of the given mutually exclusive predicates.
SourceReader = Callable[[Sequence[Column]], DataFrame]


def fetch_events_for_countries(
    read_source: SourceReader, base_filter: Column, countries: DataFrame
) -> DataFrame:
    """Read the events that match ``base_filter`` and any of the countries, without adding or removing duplicates.

    Not every connector can push down OR, so each event is read by the first of its three country codes that matches.
    """
    codes = [
        code
        for (code,) in collect_bounded(countries, MAX_LISTED_COUNTRIES, "countries")
    ]
    disjoint_predicates = []
    unmatched_conditions = [base_filter]
    for name in COUNTRY_CODE_COLUMNS:
        disjoint_predicates.append(
            _all_of([*unmatched_conditions, col(name).isin(codes)])
        )
        unmatched_conditions += [~col(name).eqNullSafe(code) for code in codes]
    return read_source(disjoint_predicates)


def fetch_bars_for_symbols(
    read_source: SourceReader, base_filter: Column, pairs: DataFrame
) -> DataFrame:
    """Read the raw bars matching ``base_filter`` for the pairs' symbols. A symbol in several pairs is read once."""
    symbols = pairs.select("symbol").distinct()
    symbol_list = [symbol for (symbol,) in symbols.take(MAX_LISTED_SYMBOLS + 1)]
    if len(symbol_list) <= MAX_LISTED_SYMBOLS:
        return read_source([base_filter & col("symbol").isin(symbol_list)])
    in_range = col("symbol").between(
        *symbols.agg(F.min("symbol"), F.max("symbol")).first()
    )
    raw_bars = read_source([base_filter & in_range])
    return raw_bars.join(symbols, "symbol", "left_semi").select(*raw_bars.columns)


def _all_of(conditions: Sequence[Column]) -> Column:
    """AND the conditions as a balanced tree, because a chain of hundreds overflows the query planner's stack."""
    mid = len(conditions) // 2
    return (
        _all_of(conditions[:mid]) & _all_of(conditions[mid:]) if mid else conditions[0]
    )

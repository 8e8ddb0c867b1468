"""The six news metrics as additive totals that can be merged and subtracted.

A mean is stored as a sum and a count. The sum is a decimal, so retracting an event or subtracting two large
running totals introduces no rounding error. Values that overflow the decimal type are summed separately.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from pressgauge.columns import NEWS_METRIC_COLUMNS
from pressgauge.functions.numbers import total

# Map each metric to its source event column.
MEAN_COLUMNS = {"avg_goldstein": "goldsteinscale", "avg_tone": "avgtone"}
SUM_COLUMNS = {
    "total_mentions": "nummentions",
    "total_sources": "numsources",
    "total_articles": "numarticles",
}
MEASURE_INPUT_COLUMNS = (*MEAN_COLUMNS.values(), *SUM_COLUMNS.values())
TOTAL_COLUMNS = (
    "event_count",
    *SUM_COLUMNS,
    *(
        f"{metric}_{suffix}"
        for metric in MEAN_COLUMNS
        for suffix in ("sum", "outsized", "count")
    ),
)


def news_total_aggregates(weight: Column) -> list[Column]:
    """Return the aggregates for ``TOTAL_COLUMNS``, counting each event ``weight`` times. Weights may be negative."""
    terms = {
        "event_count": weight,
        **{metric: col(source) * weight for metric, source in SUM_COLUMNS.items()},
    }
    for metric, source in MEAN_COLUMNS.items():
        weighted_value = col(source) * weight
        decimal_value = weighted_value.try_cast("decimal(26,14)")
        terms[f"{metric}_sum"] = decimal_value
        terms[f"{metric}_outsized"] = when(decimal_value.isNull(), weighted_value)
        terms[f"{metric}_count"] = when(weighted_value.isNotNull(), weight)
    return [total(terms[name]).alias(name) for name in TOTAL_COLUMNS]


def measures_from_totals(get_total: Callable[[str], Column] = col) -> dict[str, Column]:
    """Return the six metrics by name, using ``get_total`` to resolve each of the ``TOTAL_COLUMNS``."""

    def compute_mean(name: str) -> Column:
        value_sum = get_total(f"{name}_sum").cast("double") + get_total(
            f"{name}_outsized"
        )
        return try_divide(value_sum, get_total(f"{name}_count"))

    return {
        name: compute_mean(name) if name in MEAN_COLUMNS else get_total(name)
        for name in NEWS_METRIC_COLUMNS
    }

"""Association between hourly news metrics and the returns of the same and subsequent hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    regr_count,
    stddev_pop,
    struct,
)

from pressgauge.columns import NEWS_METRIC_COLUMNS, PAIR_KEY, PAIR_BAR_KEY
from pressgauge.functions.numbers import correlation
from pressgauge.functions.wording import impact_band, tone_band
from pressgauge.operators.series import SeriesWindows, Series

MAX_LEAD_ROWS = 6


def compute_lead_correlations(
    labelled: DataFrame, series: Series, max_lead: int = MAX_LEAD_ROWS
) -> DataFrame:
    """Correlate each news ``measure`` with the return ``lead_rows`` rows ahead, per pair."""

    def with_lead_returns(df: DataFrame, windows: SeriesWindows) -> DataFrame:
        lead_returns = (
            windows.lead("bar_return", lead) for lead in range(1, max_lead + 1)
        )
        return df.withColumn("returns", array("bar_return", *lead_returns))

    hourly_df = series.sliding(
        labelled.select(*PAIR_BAR_KEY, *NEWS_METRIC_COLUMNS, "bar_return"),
        with_lead_returns,
        after=max_lead,
    )
    measure_stats = (
        struct(
            lit(name).alias("measure"),
            col("lead_rows"),
            regr_count("later_return", name).alias("observations"),
            correlation(col(name), col("later_return"), min_rows=3).alias(
                "correlation"
            ),
        )
        for name in NEWS_METRIC_COLUMNS
    )
    return (
        hourly_df.select(
            *PAIR_KEY,
            *NEWS_METRIC_COLUMNS,
            posexplode("returns").alias("lead_rows", "later_return")
        )
        .groupBy(*PAIR_KEY, "lead_rows")
        .agg(array(*measure_stats).alias("measures"))
        .select(*PAIR_KEY, inline("measures"))
    )


def summarize_returns_by_band(outcomes_df: DataFrame) -> DataFrame:
    """Summarize ``next_return`` by country, tone band and impact band, across all of the country's symbols."""
    # Round first so that floating-point error in a mean cannot push it across a band boundary.
    return outcomes_df.groupBy(
        "country",
        tone_band(F.round("avg_tone", 9)).alias("tone_band"),
        impact_band(F.round("avg_goldstein", 9)).alias("impact_band"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        avg("next_return").alias("mean_return"),
        stddev_pop("next_return").alias("return_deviation"),
        avg("label").alias("up_share"),
    )

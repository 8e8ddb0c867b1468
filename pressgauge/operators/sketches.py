"""Approximate aggregations with documented error bounds, for cases where an exact result is not worth the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    left,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    rint,
    struct,
)

from pressgauge.columns import QUANTILE_LEVELS, QUANTILE_PERCENTS
from pressgauge.functions.numbers import finite_or_null
from pressgauge.operators.metrics import compute_auc_from_bins
from pressgauge.sources.files import materialize

# 2**13 registers give distinct counts a relative standard error of about 1.2%.
HLL_PRECISION = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many equal-frequency bins, the binned AUC is within 0.003 of the exact AUC, regardless of class balance.
AUC_BINS = 512


def approx_distinct_by_period(
    df: DataFrame, keys: Sequence[str], date_col: str, **column_groups: Sequence[str]
) -> DataFrame:
    """Estimate the distinct count of non-empty values per group and ``period``: each day, each month and ``all``.

    Each keyword maps an output column to the source columns whose values are counted together. The input is scanned
    once to build daily HyperLogLog sketches, which are merged for longer periods.
    """
    source_columns = [
        source for columns in column_groups.values() for source in columns
    ]
    daily_df = df.groupBy(*keys, date_col).agg(
        *(
            hll_sketch_agg(nullif(name, lit("")), HLL_PRECISION).alias(name)
            for name in source_columns
        )
    )
    date_str = col(date_col).cast("string")
    periods_df = daily_df.withColumn(
        "period", explode(array(date_str, left(date_str, lit(7)), lit("all")))
    )

    def estimate_distinct(columns: Sequence[str]) -> Column:
        merged, *other_sketches = (hll_union_agg(name) for name in columns)
        for sketch in other_sketches:
            merged = hll_union(merged, sketch)
        return hll_sketch_estimate(merged)

    return periods_df.groupBy(*keys, "period").agg(
        *(
            estimate_distinct(columns).alias(name)
            for name, columns in column_groups.items()
        )
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the exact count of finite values and the approximate quantile per group, ``measure`` and level.

    Each estimate is an observed value, not an interpolation.
    """
    summaries = []
    for name in measures:
        value = finite_or_null(col(name).cast("double"))
        estimates = percentile_approx(value, QUANTILE_LEVELS, QUANTILE_ACCURACY).alias(
            "estimates"
        )
        summaries.append(
            struct(
                lit(name).alias("measure"), count(value).alias("value_count"), estimates
            )
        )
    quantiles_df = (
        df.groupBy(*keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*keys, inline("summaries"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
    )
    level = get(lit(list(QUANTILE_PERCENTS)), "place").alias("level_percent")
    return quantiles_df.select(*keys, "measure", level, "value_count", "estimate")


def find_frequent_names(df: DataFrame, min_support: float) -> DataFrame:
    """Find the frequent items (heavy hitters) of each array column, with the column name as their ``kind``.

    Every name with at least twice ``min_support`` of its kind's mentions is returned, and none below ``min_support``.
    Each batch emits only the names that reach half of ``min_support`` within that batch, so rare names are never
    shuffled and an estimate undercounts by less than ``min_support / 2`` of all mentions.
    """

    def count_frequent_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch.schema.names:
                mentions = batch[kind].flatten()
                counts = pc.value_counts(mentions)
                counts = counts.filter(
                    pc.greater_equal(
                        counts.field("counts"), len(mentions) * min_support / 2
                    )
                )
                # Append a row with a null name to hold the batch total.
                names = pa.concat_arrays(
                    [counts.field("values"), pa.nulls(1, mentions.type)]
                )
                mention_counts = pa.concat_arrays(
                    [counts.field("counts"), pa.array([len(mentions)])]
                )
                yield pa.record_batch(
                    {
                        "kind": pa.repeat(kind, len(names)),
                        "name": names,
                        "mentions": mention_counts,
                    }
                )

    partial_counts_df = df.mapInArrow(
        count_frequent_per_batch, "kind string, name string, mentions bigint"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("kind", "name").agg(
            F.sum("mentions").alias("mention_estimate")
        )
    )
    totals_df = counts_df.filter(col("name").isNull()).select(
        "kind", col("mention_estimate").alias("total_mentions")
    )
    candidates_df = counts_df.dropna(subset="name").join(broadcast(totals_df), "kind")
    return candidates_df.filter(
        col("mention_estimate") >= col("total_mentions") * min_support
    )


def approx_binned_auc(
    df: DataFrame, features: Sequence[str], label_col: str, decimals: int = 6
) -> DataFrame:
    """Estimate the univariate ROC AUC of each feature, using a histogram to avoid a sort.

    Bin edges are approximate quantiles, so the estimate is robust to outliers. Each edge value also gets its own
    bin, so heavy ties are counted exactly. Features must not be null.
    """
    quantized_df = df.select(
        label_col, *(rint(col(name) * 10**decimals).alias(name) for name in features)
    )
    levels = expr(f"array({', '.join(f'{i / AUC_BINS}D' for i in range(1, AUC_BINS))})")
    quantiles = quantized_df.agg(
        *(percentile_approx(name, levels, QUANTILE_ACCURACY) for name in features)
    ).first()
    bin_edges = {
        name: np.unique(values or [])
        for name, values in zip(features, quantiles, strict=True)
    }

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {
            name: np.zeros((2, 2 * len(edges) + 1), np.int64)
            for name, edges in bin_edges.items()
        }
        for batch in batches:
            for name, edges in bin_edges.items():
                values = batch[name].to_numpy()
                bin_indices = np.searchsorted(edges, values, "left") + np.searchsorted(
                    edges, values, "right"
                )
                np.add.at(counts[name], (batch[label_col].to_numpy(), bin_indices), 1)
        for name, (negatives, positives) in counts.items():
            columns = [
                pa.repeat(name, len(positives)),
                np.arange(len(positives)),
                positives,
                negatives,
            ]
            histogram = pa.record_batch(
                columns, names=["feature", "bin", "positives", "negatives"]
            )
            yield histogram.filter(positives + negatives > 0)

    partial_bins_df = quantized_df.mapInArrow(
        build_histograms,
        "feature string, bin bigint, positives bigint, negatives bigint",
    )
    bins_df = partial_bins_df.groupBy("feature", "bin").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    return compute_auc_from_bins(bins_df, ["feature"], "bin")

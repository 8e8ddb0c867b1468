"""Evaluation metrics for classifiers and quantile forecasts, grouped by arbitrary keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    floor,
    inline,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
)

from pressgauge.columns import QUANTILE_COLUMNS, QUANTILE_PERCENTS
from pressgauge.functions.numbers import clamp, correlation, pinball_loss, safe_divide

CONFUSION_COLUMNS = ("true_pos", "false_pos", "false_neg", "true_neg")
METRICS = ("accuracy", "precision", "recall", "roc_auc")
# A row is predicted positive (a price rise) only if its probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5
# Number of adjacent scores per band. Scores are ranked within each band, then the bands are ranked.
SCORES_PER_BAND = 1000
# A return that exceeds its forecast by at most this tolerance still counts as covered.
COVERAGE_TOLERANCE = 1e-12
# Feature values this many standard deviations or more from the mean are clamped to the outermost band.
MAX_VALUE_BAND = 3


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` by thresholding ``probability``."""
    return scored.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
    )


def classification_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    score: str = "probability",
    threshold: float = DECISION_THRESHOLD,
    decimals: int = 6,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, the confusion matrix, accuracy, precision, recall and ROC AUC per group.

    The AUC is exact for scores rounded to ``decimals``, gives ties half credit, and is null for a single class. Rows
    are counted per score and ranked in two stages, within narrow score bands and then across bands, so no task sorts
    a whole group.
    """
    is_positive = col(label) == 1
    predicted_positive = col(score) > threshold
    quantized_score = rint(F.round(score, decimals) * 10**decimals).cast("long")
    by_score = scored.groupBy(*keys, quantized_score.alias("_tick")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        count_if(is_positive & predicted_positive).alias("true_pos"),
        count_if(~is_positive & predicted_positive).alias("false_pos"),
    )
    by_score = by_score.withColumns(
        {"_band": floor(col("_tick") / SCORES_PER_BAND), "_wins": _tied_pair_credit()}
    )
    totals = _merge_ranked_bins(
        _merge_ranked_bins(by_score, [*keys, "_band"], "_tick"), keys, "_band"
    )
    metrics_df = _with_rates(totals).withColumn("roc_auc", _auc())
    return metrics_df.select(
        *keys, "positives", "negatives", *CONFUSION_COLUMNS, *METRICS
    )


def compute_auc_from_bins(
    bins: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compute ROC AUC per group from the ``positives`` and ``negatives`` in a small number of ordered score bins."""
    totals = _merge_ranked_bins(
        bins.withColumn("_wins", _tied_pair_credit()), keys, order_col
    )
    return totals.select(*keys, "positives", "negatives", _auc().alias("roc_auc"))


def threshold_sweep(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix and rates at every decision threshold from 0% to 100% in 1% steps.

    Rows are pre-aggregated by how many thresholds they exceed, so only the counts are exploded over the 101 thresholds.
    """
    nearest_percent = rint(col("probability") * 100)
    thresholds_exceeded = (
        nearest_percent + (col("probability") > nearest_percent / 100).cast("int")
    ).alias("_exceeded")
    counts = scored.groupBy(*keys, thresholds_exceeded).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    predicted_positive = (col("threshold_percent") < col("_exceeded")).cast("int")
    totals = (
        counts.withColumn("threshold_percent", explode(sequence(lit(0), lit(100))))
        .groupBy(*keys, "threshold_percent")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(col("positives") * predicted_positive).alias("true_pos"),
            F.sum(col("negatives") * predicted_positive).alias("false_pos"),
        )
    )
    false_pos_rate = safe_divide(col("false_pos"), col("negatives")).alias(
        "false_pos_rate"
    )
    return _with_rates(totals).select(
        *keys,
        "threshold_percent",
        *CONFUSION_COLUMNS,
        "accuracy",
        "precision",
        "recall",
        false_pos_rate
    )


def quantile_loss(
    forecasts: DataFrame, actual_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mean pinball loss and coverage (share of actuals at or below the forecast) per group and quantile."""
    quantile_metrics = []
    for percent, forecast_col in zip(QUANTILE_PERCENTS, QUANTILE_COLUMNS, strict=True):
        error = col(actual_col) - col(forecast_col)
        quantile_metrics.append(
            struct(
                lit(percent).alias("level_percent"),
                count("*").alias("row_count"),
                avg(pinball_loss(error, percent / 100)).alias("pinball_loss"),
                avg((error <= COVERAGE_TOLERANCE).cast("double")).alias("coverage"),
            )
        )
    return (
        forecasts.groupBy(*keys)
        .agg(array(*quantile_metrics).alias("_levels"))
        .select(*keys, inline("_levels"))
    )


def feature_importance(attributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each group's features by mean absolute attribution. ``direction`` is the value-attribution correlation."""
    attribution = col("attribution")
    feature_stats = attributions.groupBy(*keys, "feature").agg(
        count("*").alias("row_count"),
        avg(F.abs(attribution)).alias("mean_abs_attribution"),
        avg(attribution).alias("mean_attribution"),
        correlation(col("feature_value"), attribution).alias("direction"),
    )
    # Round so that floating-point noise does not break ties between equally important features.
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("mean_abs_attribution", 9).desc(), "feature"
    )
    return feature_stats.withColumn("importance_rank", row_number().over(rank_window))


def attribution_summary(attributions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the data for a summary plot: each feature's overall rank and its attribution statistics per value band.

    ``value_band`` is the standardized feature value rounded to the nearest integer and clamped to the outermost bands.
    """
    attribution = col("attribution")
    value_band = clamp(rint("feature_value"), -MAX_VALUE_BAND, MAX_VALUE_BAND).cast(
        "int"
    )
    band_stats = attributions.groupBy(
        *keys, "feature", value_band.alias("value_band")
    ).agg(
        count("*").alias("row_count"),
        F.min(attribution).alias("min_attribution"),
        avg(attribution).alias("mean_attribution"),
        F.max(attribution).alias("max_attribution"),
        F.sum(F.abs(attribution)).alias("importance"),
    )
    feature_window = Window.partitionBy(*keys, "feature")
    importance = F.sum("importance").over(feature_window) / F.sum("row_count").over(
        feature_window
    )
    rank = dense_rank().over(
        Window.partitionBy(*keys).orderBy(F.round("importance", 9).desc(), "feature")
    )
    return band_stats.withColumn("importance", importance).withColumn(
        "importance_rank", rank
    )


def _tied_pair_credit() -> Column:
    return col("positives").cast("double") * col("negatives") / 2


def _merge_ranked_bins(
    bins: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum ordered bins per group, adding to ``_wins`` each pair of a positive and a negative from a lower bin."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    ranked = bins.withColumn(
        "_wins", col("_wins") + col("positives").cast("double") * negatives_below
    )
    return ranked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in bins.drop(*keys, order_col).columns)
    )


def _auc() -> Column:
    return try_divide("_wins", col("positives").cast("double") * col("negatives"))


def _with_rates(totals: DataFrame) -> DataFrame:
    positives = col("positives")
    negatives = col("negatives")
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    return totals.withColumns(
        {
            "false_neg": positives - true_pos,
            "true_neg": negatives - false_pos,
            "accuracy": safe_divide(
                true_pos + negatives - false_pos, positives + negatives
            ),
            "precision": safe_divide(true_pos, true_pos + false_pos),
            "recall": safe_divide(true_pos, positives),
        }
    )

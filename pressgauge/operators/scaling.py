"""Mean imputation and standardization per series. Fitting is separate from applying, so statistics can be stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from pressgauge.columns import FEATURE_COLUMNS, PAIR_KEY
from pressgauge.functions.numbers import EPSILON
from pressgauge.sources.sizing import broadcast_if_small


def fit_scaler(
    df: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return one row per series with its ``row_count`` and a struct of statistics per feature, in feature order.

    ``deviation`` is the population standard deviation after imputing nulls with ``fill_mean``. Imputed values add
    nothing to the sum of squared deviations, so a single pass is enough.
    """
    statistics = (expr(f"""struct(
            count(*) - count(`{name}`) AS null_count,
            avg(`{name}`) AS fill_mean,
            sqrt(var_pop(`{name}`) * count(`{name}`) / count(*)) AS deviation
        ) AS `{name}`""") for name in features)
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), struct(*statistics).alias("statistics")
    )


def apply_scaler(
    df: DataFrame, scaler: DataFrame, unusable: float | None = None
) -> DataFrame:
    """Impute and standardize the scaler's features, dropping rows whose series is not in the scaler.

    A constant feature is set to 0. A feature that was entirely null at fit time is set to ``unusable``.
    """
    scaled_columns = {
        name: _standardize_column(name, unusable) for name in _get_feature_names(scaler)
    }
    joined_df = df.join(
        broadcast_if_small(scaler).drop("row_count"), _get_key_columns(scaler)
    )
    return joined_df.withColumns(scaled_columns).select(*df.columns)


def scaler_report(scaler: DataFrame) -> DataFrame:
    """Unpivot the scaler statistics to one row per series and feature, with a ``usable`` flag."""
    feature_stats = (
        col("statistics")[name].withField("feature", lit(name))
        for name in _get_feature_names(scaler)
    )
    is_usable = (col("null_count") < col("row_count")).alias("usable")
    return scaler.select("*", inline(array(*feature_stats))).select(
        *_get_key_columns(scaler),
        "feature",
        "row_count",
        "null_count",
        is_usable,
        "fill_mean",
        "deviation",
    )


def _standardize_column(name: str, unusable: float | None) -> Column:
    mean = f"statistics.`{name}`.fill_mean"
    stddev = f"statistics.`{name}`.deviation"
    return expr(f"""CASE
        WHEN {mean} IS NULL THEN {"NULL" if unusable is None else unusable}
        WHEN `{name}` IS NULL OR {stddev} < {EPSILON} THEN 0
        ELSE (`{name}` - {mean}) / {stddev}
    END""")


def _get_feature_names(scaler: DataFrame) -> list[str]:
    return scaler.schema["statistics"].dataType.names


def _get_key_columns(scaler: DataFrame) -> list[str]:
    return [name for name in scaler.columns if name not in ("row_count", "statistics")]

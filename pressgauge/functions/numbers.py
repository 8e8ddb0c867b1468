"""Numeric expressions with explicit handling of missing and degenerate values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    expr,
    floor,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    repeat,
    replace,
    size,
    sqrt,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

# A standard deviation or vector norm below this is floating-point noise and is treated as zero.
EPSILON = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def finite_or_null_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces non-finite values in the named columns with null."""
    return {name: finite_or_null(col(name)) for name in names}


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float = 0.0
) -> Column:
    """Divide two columns, returning ``otherwise`` if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(otherwise))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def pinball_loss(error: Column, quantile: float) -> Column:
    """Compute the pinball loss of a quantile forecast, where ``error`` is actual minus predicted."""
    return greatest(quantile * error, (quantile - 1) * error)


def total(value: Column) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def multiset_hash(*columns: Column | str) -> Column:
    """Aggregate function: compute a hash that is independent of row order but sensitive to duplicates."""
    return F.sum(xxhash64(*columns).cast("decimal(28,0)"))


def content_hash(*columns: str) -> Column:
    """Aggregate function: :func:`multiset_hash` with null flags, to detect a value moving to a previously null column."""
    return multiset_hash(*columns, *(col(name).isNull() for name in columns))


def correlation(x: Column, y: Column, min_rows: int = 2) -> Column:
    """Aggregate function: Pearson correlation of non-null pairs; null below ``min_rows`` or if x or y is constant."""
    pair_count = regr_count(y, x)
    sxx = regr_sxx(y, x)
    syy = regr_syy(y, x)
    has_variance = least(sxx, syy) >= pair_count * EPSILON**2
    coefficient = try_divide(regr_sxy(y, x), sqrt(sxx) * sqrt(syy))
    return when((pair_count >= min_rows) & has_variance, coefficient)


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Compute the weighted sum of the named columns plus an intercept, which may be infinite."""
    terms = (
        f"double('{weight}') * `{name}`"
        for name, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join([f"double('{intercept}')", *terms]))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Compute the linearly interpolated quantile of a non-empty array sorted in ascending order."""
    position = (size(sorted_values) - 1) * quantile
    lower, upper = (
        get(sorted_values, index.cast("int"))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def plain_decimal(value: Column) -> Column:
    """Format a finite double as its shortest round-trip decimal string, with a decimal place and no exponent."""
    text = value.cast("string")
    magnitude = F.abs(value)
    # The JVM prints some long numbers with one more digit than necessary, so try lower precisions first.
    candidates = [
        format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    scientific = coalesce(
        *(
            when(candidate.try_cast("double") == magnitude, candidate)
            for candidate in candidates
        )
    )
    expanded = transform(array(scientific), _expand_scientific_notation)[0]
    sign = when(value < 0, "-").otherwise("")
    return when((length(text) <= 16) & ~text.contains("E"), text).otherwise(
        concat(sign, expanded)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal, e.g. ``2.500e-04`` to ``0.00025``."""
    exponent = substring_index(scientific, "e", -1).cast("int")
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    integer_digits = greatest(exponent, lit(0)) + 1
    decimal_text = concat(
        left(padded, integer_digits), lit("."), substr(padded, integer_digits + 1)
    )
    return regexp_replace(decimal_text, r"(\.\d+?)0*$", "$1")

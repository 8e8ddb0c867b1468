"""Single-pass exponential smoothing over the full history, implemented with plain window functions.

Smoothing is a recurrence, ``y[t] = decay * y[t-1] + term[t]``, which SQL cannot express directly. Its closed form is
the cumulative sum of ``term / decay**t``, times ``decay**t``. Because those powers would overflow on a long series,
the sum restarts in each block, and each block adds the carry-over from the preceding blocks.

The carry-over is a single number per block, so the blocks of a long series can run in parallel. The chunked and
unchunked paths use the same arithmetic and give bit-identical results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    product,
    struct,
    when,
)

from pressgauge.operators.series import SeriesWindows, Series
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import broadcast_if_small

# With weights up to MAX_ALPHA, the powers within a block of this length stay between 1e-155 and 1e155.
BLOCK_ROWS = 1024
MAX_ALPHA = 0.5
BLOCK_ORDER = ("_block", "_step")


@dataclass(frozen=True)
class DecayingSum:
    """``offset`` plus the cumulative sum of ``term``, where each term decays by a factor of ``1 - weight`` per row.

    ``term`` may reference the previous row in its window, and ``weight`` may vary by row. A null term counts as zero,
    and a null offset gives a null result.
    """

    term: Callable[[SeriesWindows], Column]
    weight: float | Column
    offset: Column

    def __post_init__(self) -> None:
        if not isinstance(self.weight, Column) and not 0 < self.weight <= MAX_ALPHA:
            raise ValueError(
                f"The weight must be above 0 and at most {MAX_ALPHA}, not {self.weight}"
            )

    def kept(self, block_window: WindowSpec) -> Column:
        """Return the cumulative decay factor since the start of the block."""
        if isinstance(self.weight, Column):
            return product(1 - self.weight).over(block_window)
        return expr(f"pow({1 - self.weight!r}D, _step + 1)")

    @property
    def lift(self) -> float:
        """Scale factor that centres the range of ``kept`` on 1."""
        return (
            1 - (MAX_ALPHA if isinstance(self.weight, Column) else self.weight)
        ) ** -(BLOCK_ROWS // 2)


def exponential_moving_average(
    column: str, weight: float | Column, start: Column | None = None
) -> DecayingSum:
    """Define the exponential moving average (EMA) of a column that has no nulls after its first value.

    The EMA is seeded with that first value, or with ``start`` where it is not null. It is expressed as the current
    value plus a decaying sum of past differences, which keeps a constant series exactly constant.
    """
    value = col(column)

    def compute_diff_term(windows: SeriesWindows) -> Column:
        weighted_diff = (1 - weight) * (windows.lag(value) - value)
        return (
            weighted_diff if start is None else coalesce(weighted_diff, start - value)
        )

    return DecayingSum(compute_diff_term, weight, offset=value)


def span_to_alpha(rows: int) -> float:
    """Convert an EMA span of ``rows`` rows to the conventional smoothing factor."""
    return 2 / (rows + 1)


def order_by_blocks(rows: DataFrame, series: Series) -> tuple[DataFrame, Series]:
    """Order a numbered series by block and step, so its windows share one sort with :func:`with_decaying_sums`."""
    row_index = col(series.place) - 1
    blocked_df = rows.withColumns(
        {"_block": floor(row_index / BLOCK_ROWS), "_step": row_index % BLOCK_ROWS}
    )
    return blocked_df, replace(series, order=BLOCK_ORDER)


def with_decaying_sums(
    rows: DataFrame, series: Series, **columns: DecayingSum
) -> DataFrame:
    """Add one decaying sum column per keyword argument. The series must have a row number column."""
    passthrough_columns = [name for name in rows.columns if name not in columns]

    def add_terms(df: DataFrame, windows: SeriesWindows) -> DataFrame:
        return df.withColumns(
            {
                f"_{name}": coalesce(spec.term(windows), lit(0.0))
                for name, spec in columns.items()
            }
        )

    rows = series.sliding(rows, add_terms, before=1)
    if series.order != BLOCK_ORDER:
        rows, series = order_by_blocks(rows, series)
    block_window = SeriesWindows((*series.keys, "_block"), ("_step",)).up_to()

    block_sums, result_columns = {}, []
    for i, (name, spec) in enumerate(columns.items()):
        scale = f"(_kept_{name} * {spec.lift!r}D)"
        block_sums[f"_{name}"] = expr(scale) * expr(f"sum(_{name} / {scale})").over(
            block_window
        )
        result_columns.append(
            (
                spec.offset + expr(f"_{name} + _kept_{name} * nvl(_carried[{i}], 0)")
            ).alias(name)
        )
    decay_factors = {
        f"_kept_{name}": spec.kept(block_window) for name, spec in columns.items()
    }
    block_state = struct(
        array(*block_sums).alias("own"), array(*decay_factors).alias("kept")
    )
    summed = rows.withColumns(decay_factors).withColumns(block_sums)
    summed = summed.withColumn(
        "_end", when(col("_step") == BLOCK_ROWS - 1, block_state)
    )
    add_carry = _carry_between_tasks if series.in_pieces else _carry_within_task
    return add_carry(summed, series).select(*passthrough_columns, *result_columns)


def _carry_within_task(summed: DataFrame, series: Series) -> DataFrame:
    """Add ``_carried``: the sums at the end of the previous block, or null for the first block."""
    block_ends = collect_list("_end").over(
        SeriesWindows(series.keys, series.order).up_to(-1)
    )
    carry_sql = """aggregate(
        _ends, CAST(NULL AS array<double>), (sums, e) -> transform(e.own, (own, i) -> own + e.kept[i] * nvl(sums[i], 0))
    )"""
    return summed.withColumn("_ends", block_ends).withColumn(
        "_carried", expr(carry_sql)
    )


def _carry_between_tasks(summed: DataFrame, series: Series) -> DataFrame:
    """Add ``_carried`` for chunked series. Only one row per block is grouped by series key."""
    keys = list(series.keys)
    summed = materialize(summed)

    def accumulate_blocks(group: pa.Table) -> pa.Table:
        blocks = group.sort_by("_block")
        sums, decay_factors = (
            np.stack(blocks[name].to_numpy()) for name in ("_carried", "kept")
        )
        for i in range(1, len(sums)):
            sums[i] += decay_factors[i] * sums[i - 1]
        return blocks.select([*keys, "_block"]).append_column(
            "_carried", pa.array(list(sums))
        )

    block_ends_df = summed.filter("_end IS NOT NULL")
    block_ends_df = block_ends_df.selectExpr(
        *keys, "_block + 1 AS _block", "_end.own AS _carried", "_end.kept AS kept"
    )
    carry_df = materialize(
        block_ends_df.groupBy(*keys).applyInArrow(
            accumulate_blocks, block_ends_df.drop("kept").schema
        )
    )
    return summed.join(broadcast_if_small(carry_df), [*keys, "_block"], "left")

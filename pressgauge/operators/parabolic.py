"""Wilder's Parabolic SAR (stop and reverse), a recursive indicator that window functions cannot express."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from pressgauge.operators.series import SeriesWindows, Series
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import broadcast_if_small

# The acceleration factor increases by this step at each new extreme point, up to the limit.
ACCELERATION_STEP, ACCELERATION_LIMIT = 0.02, 0.2
STOP_COLUMNS = (
    "trend_psar_up",
    "trend_psar_down",
    "trend_psar_up_indicator",
    "trend_psar_down_indicator",
)


class Stop(NamedTuple):
    """The SAR at one bar and the state needed for the next. ``side`` is 1 in an uptrend and -1 in a downtrend."""

    level: float
    side: float
    turned: float
    extreme: float
    speed: float
    high: float
    low: float
    earlier_high: float
    earlier_low: float

    def after(self, high: float, low: float) -> "Stop":
        """Return the state at the next bar. Prices are negated in a downtrend, so one formula handles both trends."""
        side, extreme, acceleration = self.side, self.extreme, self.speed
        favorable_price, adverse_price = (high, low) if side > 0 else (low, high)
        bounds = (
            (self.low, self.earlier_low) if side > 0 else (self.high, self.earlier_high)
        )
        level = side * min(
            side * price
            for price in (self.level + acceleration * (extreme - self.level), *bounds)
        )
        is_reversal = side * adverse_price < side * level
        if is_reversal:
            level, side, extreme, acceleration = (
                side * max(side * extreme, side * favorable_price),
                -side,
                adverse_price,
                ACCELERATION_STEP,
            )
        elif side * favorable_price > side * extreme:
            extreme, acceleration = favorable_price, min(
                acceleration + ACCELERATION_STEP, ACCELERATION_LIMIT
            )
        return Stop(
            level,
            side,
            float(is_reversal),
            extreme,
            acceleration,
            high,
            low,
            self.high,
            self.low,
        )


def compute_parabolic_stops(
    highs: Iterable[float], lows: Iterable[float], state: Stop | None = None
) -> Iterator[Stop]:
    """Yield the SAR state at each bar, resuming from ``state``. A new series starts in an uptrend at its first low."""
    for high, low in zip(highs, lows, strict=True):
        state = (
            state.after(high, low)
            if state
            else Stop(low, 1.0, 0.0, high, ACCELERATION_STEP, high, low, high, low)
        )
        yield state


def with_parabolic_stop(bars: DataFrame, series: Series) -> DataFrame:
    """Add the Parabolic SAR to row-numbered bars with ``high`` and ``low`` columns.

    The value is in ``trend_psar_up`` during an uptrend and ``trend_psar_down`` during a downtrend. The two indicator
    columns flag the bars where the trend reverses.
    """
    order_col, input_cols = series.place, bars.columns

    def add_stops(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(order_col)
        level, side, is_reversal, *_ = map(pa.array, zip(*_scan_stops(ordered)))
        trend_masks = pc.greater(side, 0), pc.less(side, 0)
        stop_arrays = [
            *(pc.if_else(mask, level, None) for mask in trend_masks),
            *(pc.if_else(mask, is_reversal, 0.0) for mask in trend_masks),
        ]
        return pa.table(
            [*ordered.select(input_cols).columns, *stop_arrays],
            names=[*input_cols, *STOP_COLUMNS],
        )

    schema = StructType(
        [
            *bars.schema.fields,
            *(StructField(name, DoubleType()) for name in STOP_COLUMNS),
        ]
    )
    if not series.in_pieces:
        return bars.groupBy(*series.keys).applyInArrow(add_stops, schema)
    chunk_keys = [*series.keys, "_piece"]
    chunks = materialize(
        bars.withColumn("_piece", floor(col(order_col) / series.task_rows))
    )
    initial_states = _resolve_initial_stops(
        chunks.select(*chunk_keys, order_col, "high", "low"), series
    )
    return (
        chunks.join(broadcast_if_small(initial_states), chunk_keys)
        .groupBy(*chunk_keys)
        .applyInArrow(add_stops, schema)
    )


def _resolve_initial_stops(chunks: DataFrame, series: Series) -> DataFrame:
    """Return each chunk's initial state as ``_start``: the SAR state at the last bar of the previous chunk.

    This is a fixed-point iteration. Every chunk starts with no state and is recomputed whenever the previous chunk's
    final state differs from the one it assumed. Runs converge once they reverse on the same bar, so two iterations
    are typical; only a chunk with no such reversal needs an extra one.
    """
    order_col = series.place
    chunk_keys = [*series.keys, "_piece"]

    def compute_final_state(group: pa.Table) -> pa.Table:
        *_, final_state = _scan_stops(group.sort_by(order_col))
        return (
            group.select([*chunk_keys, "_start"])
            .slice(0, 1)
            .append_column("_end", pa.array([list(final_state)]))
        )

    null_state = lit(None).cast("array<double>")
    pending = chunks.select(*chunk_keys).distinct().withColumn("_start", null_state)
    converged = pending.withColumn("_end", null_state).limit(0)
    while not pending.isEmpty():
        recomputed = (
            chunks.join(broadcast_if_small(pending), chunk_keys)
            .groupBy(*chunk_keys)
            .applyInArrow(compute_final_state, converged.schema)
        )
        states = materialize(
            recomputed.union(converged).withColumn(
                "_handed", SeriesWindows(series.keys, ("_piece",)).lag("_end")
            )
        )
        is_converged = col("_start").eqNullSafe(col("_handed"))
        pending = states.filter(~is_converged).selectExpr(
            *chunk_keys, "_handed AS _start"
        )
        converged = states.filter(is_converged).drop("_handed")
    return converged.drop("_end")


def _scan_stops(bars: pa.Table) -> Iterator[Stop]:
    initial_state = bars["_start"][0].as_py() if "_start" in bars.column_names else None
    highs, lows = (bars[name].fill_null(0.0).to_pylist() for name in ("high", "low"))
    return compute_parabolic_stops(highs, lows, initial_state and Stop(*initial_state))

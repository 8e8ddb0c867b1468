"""Skew-tolerant window computations over ordered series, where one series may be too large for a single task.

A window partitioned by symbol sends each symbol's full history to a single task. :class:`Series` does this only
for series whose row counts show that they fit. Longer series are split into chunks (the ``_piece`` column) that run
in parallel. Each chunk receives the state it needs from the other chunks, so both paths return the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import cores

# Maximum number of rows of one group to process in a single task.
ROWS_PER_TASK = 25_000
# Partitions are sized to hold this many groups of ROWS_PER_TASK rows.
GROUPS_PER_PARTITION = 40
# Maximum number of skewed keys to isolate with a filter. Above this limit, all series are chunked.
MAX_LONG_KEYS = 10_000


@dataclass(frozen=True)
class SeriesWindows:
    """Window specifications for a series or for one chunk of a series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @cached_property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def lag(self, value: Column | str, rows: int = 1) -> Column:
        return F.lag(value, rows).over(self.window)

    def lead(self, value: Column | str, rows: int = 1) -> Column:
        return F.lead(value, rows).over(self.window)

    def trailing(self, rows: int) -> WindowSpec:
        """Return a rolling window of ``rows`` rows that ends at the current row."""
        return self.window.rowsBetween(1 - rows, 0)

    def up_to(self, end: int = Window.currentRow) -> WindowSpec:
        """Return an expanding window from the first row to the row at offset ``end``."""
        return self.window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of ``value`` from the start of the series to the row at offset ``end``."""

    value: Column
    end: int = Window.currentRow

    def over(self, windows: SeriesWindows) -> Column:
        return F.sum(self.value).over(windows.up_to(self.end))

    def of_piece(self, order: Column) -> Column:
        return F.sum(self.value)

    def from_other_pieces(
        self, chunk_agg: Column, cross_chunk_windows: SeriesWindows
    ) -> Column:
        if self.end == Window.unboundedFollowing:
            return (
                F.sum(chunk_agg).over(cross_chunk_windows.up_to(self.end)) - chunk_agg
            )
        return F.sum(chunk_agg).over(cross_chunk_windows.up_to(-1))

    def combine(self, local: Column, others: Column) -> Column:
        return coalesce(local + others, local, others)


@dataclass(frozen=True)
class LastNonNull:
    """Forward fill: the last non-null ``value`` up to the current row, or up to the previous row with ``end=-1``."""

    value: Column
    end: int = Window.currentRow

    def over(self, windows: SeriesWindows) -> Column:
        return last(self.value, ignorenulls=True).over(windows.up_to(self.end))

    def of_piece(self, order: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), order))

    def from_other_pieces(
        self, chunk_agg: Column, cross_chunk_windows: SeriesWindows
    ) -> Column:
        return last(chunk_agg, ignorenulls=True).over(cross_chunk_windows.up_to(-1))

    def combine(self, local: Column, others: Column) -> Column:
        return coalesce(local, others)


@dataclass(frozen=True)
class RunningAggregate:
    """Cumulative aggregate up to the current row, such as a product. ``merge`` combines partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, windows: SeriesWindows) -> Column:
        return self.aggregate(self.value).over(windows.up_to())

    def of_piece(self, order: Column) -> Column:
        return self.aggregate(self.value)

    def from_other_pieces(
        self, chunk_agg: Column, cross_chunk_windows: SeriesWindows
    ) -> Column:
        return self.aggregate(chunk_agg).over(cross_chunk_windows.up_to(-1))

    def combine(self, local: Column, others: Column) -> Column:
        return coalesce(self.merge(local, others), local, others)


Accumulator = RunningSum | LastNonNull | RunningAggregate
# A transformation that processes each series independently.
Step = Callable[[DataFrame, "Series"], DataFrame]


def row_number() -> RunningSum:
    """Return an accumulator for the 1-based row number within a series."""
    return RunningSum(lit(1))


def series_length() -> RunningSum:
    """Return an accumulator for the total row count of a series."""
    return RunningSum(lit(1), Window.unboundedFollowing)


def select_step(*columns: Column | str) -> Step:
    """Return a step that selects ``columns``, so the next step does not materialize columns it does not need."""
    return lambda rows, _: rows.select(*columns)


def compute_partition_count(
    spark: SparkSession, rows: int, task_rows: int = ROWS_PER_TASK
) -> int:
    """Return a partition count high enough to use every core and keep partitions moderately sized."""
    return max(cores(spark), rows // (task_rows * GROUPS_PER_PARTITION))


@dataclass(frozen=True)
class Series:
    """Plan for partitioning a table into series. ``keys`` must be non-null and ``order`` unique within a series.

    ``place`` optionally names an existing gapless row number column, which avoids recomputing it.
    ``long_keys`` optionally lists the skewed values of the first key, whose series must be chunked (``in_pieces``).
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    in_pieces: bool
    task_rows: int = ROWS_PER_TASK
    place: str | None = None
    long_keys: tuple[object, ...] = ()

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        task_rows: int = ROWS_PER_TASK,
    ) -> "Series":
        """Build a plan for ``rows``, or for any table with no more rows per key. Only the key columns are read."""
        return cls.from_counts(rows.groupBy(*keys).count(), keys, order, task_rows)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        task_rows: int = ROWS_PER_TASK,
    ) -> "Series":
        """Build a plan from a table whose ``count`` column is an upper bound on the length of each series."""
        max_count, total_rows = counts_df.agg(F.max("count"), F.sum("count")).first()
        partitions = compute_partition_count(
            counts_df.sparkSession, total_rows or 0, task_rows
        )
        plan = cls(
            tuple(keys),
            tuple(order),
            partitions,
            (max_count or 0) > task_rows,
            task_rows,
        )
        if not plan.in_pieces:
            return plan
        skewed_keys = (
            counts_df.filter(col("count") > task_rows)
            .select(keys[0])
            .distinct()
            .take(MAX_LONG_KEYS + 1)
        )
        return (
            replace(plan, long_keys=tuple(key for (key,) in skewed_keys))
            if len(skewed_keys) <= MAX_LONG_KEYS
            else plan
        )

    def route(self, rows: DataFrame, *steps: Step) -> DataFrame:
        """Apply the steps to short series unchunked and to skewed series in chunks, then union the results.

        Short series are shuffled once and never materialized, regardless of skew in other series. ``rows`` is read
        once per branch, with the filter pushed down to the scan.
        """
        if not self.long_keys:
            return reduce(lambda df, step: step(df, self), steps, rows)
        is_skewed = col(self.keys[0]).isin(*self.long_keys)
        chunked_plan = replace(self, long_keys=())
        unskewed_df = replace(chunked_plan, in_pieces=False).route(
            rows.filter(~is_skewed), *steps
        )
        return unskewed_df.unionByName(
            chunked_plan.route(rows.filter(is_skewed), *steps)
        )

    def ordered_by(self, *order: str) -> "Series":
        return replace(self, order=order, place=None)

    def divided_by(self, key: str) -> "Series":
        return replace(self, keys=(*self.keys, key))

    def numbered_by(self, place: str) -> "Series":
        return replace(self, place=place)

    def cluster(self, rows: DataFrame, *partition_keys: str) -> DataFrame:
        """Repartition by all keys or a subset so later aggregations and windows share one shuffle. No-op if chunked."""
        return (
            rows
            if self.in_pieces
            else rows.repartition(self.partitions, *(partition_keys or self.keys))
        )

    def accumulate(self, rows: DataFrame, **columns: Accumulator) -> DataFrame:
        """Add cumulative columns that depend on the full history of a series.

        When chunked, each chunk is aggregated to one row, and those rows are accumulated and joined back.
        """
        if not self.in_pieces:
            windows = SeriesWindows(self.keys, self.order)
            return rows.withColumns(
                {name: acc.over(windows) for name, acc in columns.items()}
            )

        # Range boundaries are sampled, so materialize the chunks to ensure both branches see the same ones.
        partitioned_df = rows.repartitionByRange(
            self.partitions, *self.keys, *self.order
        )
        chunked_df = materialize(
            partitioned_df.withColumn("_piece", spark_partition_id())
        )
        chunk_windows = SeriesWindows((*self.keys, "_piece"), self.order)
        # Safe to broadcast: only series that cross a range boundary have carry-over rows, at most two per partition.
        carry_df = broadcast(self._hand_overs(chunked_df, columns))
        combined_columns = {
            name: acc.combine(acc.over(chunk_windows), col("_others")[name])
            for name, acc in columns.items()
        }
        return (
            chunked_df.join(carry_df, list(chunk_windows.keys), "left")
            .withColumns(combined_columns)
            .drop("_piece", "_others")
        )

    def sliding(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, SeriesWindows], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``transform``, which adds columns using at most ``before`` preceding and ``after`` following rows.

        When chunked, each chunk overlaps its neighbours by that many rows, and the overlap is dropped afterwards.
        """
        if not self.in_pieces:
            return transform(rows, SeriesWindows(self.keys, self.order))

        chunk_size = max(self.task_rows, before + after)
        numbered_df = rows if self.place else self.accumulate(rows, _place=row_number())
        row_num = col(self.place or "_place")
        chunk_ids = sequence(
            floor(greatest(row_num - after, lit(0)) / chunk_size),
            floor((row_num + before) / chunk_size),
        )
        # Assign chunks round-robin, since hash partitioning could put several chunks of a long series in one task.
        partition_id = pmod(
            F.hash(*self.keys) + col("_piece"), lit(self.partitions)
        ).cast("int")
        overlapping_df = numbered_df.withColumn(
            "_piece", explode(chunk_ids)
        ).withColumn("_task", partition_id)
        chunk_windows = SeriesWindows((*self.keys, "_piece", "_task"), self.order)
        result_df = transform(
            overlapping_df.repartitionById(self.partitions, "_task"), chunk_windows
        )
        return result_df.filter(col("_piece") == floor(row_num / chunk_size)).drop(
            "_place", "_piece", "_task"
        )

    def with_next(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add lead columns. Each keyword maps an output column to the source column to read from the next row."""

        def add_lead_columns(df: DataFrame, windows: SeriesWindows) -> DataFrame:
            return df.withColumns(
                {name: windows.lead(source) for name, source in columns.items()}
            )

        return self.sliding(rows, add_lead_columns, after=1)

    def _hand_overs(
        self, chunked_df: DataFrame, columns: dict[str, Accumulator]
    ) -> DataFrame:
        order = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        chunk_aggs_df = chunked_df.groupBy(*self.keys, "_piece").agg(
            *(acc.of_piece(order).alias(name) for name, acc in columns.items())
        )
        cross_chunk_windows = SeriesWindows(self.keys, ("_piece",))
        carry_columns = (
            acc.from_other_pieces(col(name), cross_chunk_windows).alias(name)
            for name, acc in columns.items()
        )
        return (
            chunk_aggs_df.withColumns(
                {
                    "_others": struct(*carry_columns),
                    "_pieces": series_length().over(cross_chunk_windows),
                }
            )
            .filter("_pieces > 1")
            .select(*self.keys, "_piece", "_others")
        )

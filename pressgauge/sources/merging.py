"""Copy-on-write upserts that merge changes into the affected partitions with a single shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from pressgauge.sources.files import Folder, materialize
from pressgauge.sources.sizing import (
    TASK_BYTES,
    collect_bounded,
    estimate_bytes,
    next_power_of_two,
)
from pressgauge.sources.tables import Table

PART = "part_no"
# Target partition size. It keeps the cost of updating one row roughly constant regardless of table size.
PART_BYTES = TASK_BYTES
MAX_PARTS = 2**15


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme that co-locates rows whose ``column`` maps to the same ``number``.

    A given key must always map to the same number.
    """

    column: str
    number: Callable[[Column], Column]

    @classmethod
    def by_day(cls, column: str) -> "Layout":
        return cls(column, lambda timestamp: unix_date(timestamp.cast("date")))

    @classmethod
    def by_hash(cls, column: str) -> "Layout":
        return cls(column, xxhash64)

    def part(self, parts: int) -> Column:
        return pmod(coalesce(self.number(col(self.column)), lit(0)), lit(parts)).cast(
            "int"
        )


class KeyedTable(Table):
    """A table with one row per key. Keys are compared with null-safe equality."""

    def __init__(self, folder: Folder, keys: Sequence[str], layout: Layout):
        super().__init__(folder)
        self.keys = list(keys)
        self.layout = layout

    @property
    def parts(self) -> int:
        return self.notes.get("parts", 1)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on all of that DataFrame's columns."""
        return (
            super().read()
            if matching is None
            else _null_safe_join(self.read_parts(matching), matching, "left_semi")
        )

    def read_parts(self, like: DataFrame) -> DataFrame:
        """Read all partitions that the rows of ``like`` map to."""
        return self.read_partitions(PART, self._touched(like))

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column holding the existing row with the same key, or null if there is none."""
        existing_df = self.read_parts(like=rows).select(struct("*").alias("stored"))
        return rows.join(
            existing_df,
            [col(key).eqNullSafe(col("stored")[key]) for key in self.keys],
            "left",
        )

    def upsert(
        self,
        rows: DataFrame,
        delete_if: Column | None = None,
        batch_id: int | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Upsert one row per key, deleting keys where ``delete_if`` is true, and return the materialized input.

        A restarted stream replays its last micro-batch. If that ``batch_id`` is already committed, the table is left
        unchanged, but the rows are still computed because that is what advances the streaming state.
        """
        changes_df = materialize(rows, self.spark)
        if not self.holds(batch_id):
            self._merge(changes_df, delete_if, {**notes, "batch_id": batch_id})
        return changes_df

    def delete(self, condition: Column) -> None:
        """Delete the rows that match ``condition``, rewriting the affected partitions without a shuffle."""
        affected_parts = self._touched(self.read().filter(condition))
        retained_df = self.read_partitions(PART, affected_parts).filter(
            ~condition.eqNullSafe(True)
        )
        staged_folders = self.stage(
            retained_df.withColumn(PART, self.layout.part(self.parts)), [PART]
        )
        unchanged_folders = set(self.manifest.folders) - self._folders_of(
            PART, affected_parts
        )
        self.commit(
            [*sorted(unchanged_folders), *staged_folders], self.schema, self.notes
        )

    def holds(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` is the most recently committed micro-batch."""
        return batch_id is not None and self.notes.get("batch_id") == batch_id

    def _merge(
        self, changes_df: DataFrame, delete_if: Column | None, notes: dict[str, Any]
    ) -> None:
        total_bytes = estimate_bytes(changes_df) + (
            estimate_bytes(self.read()) if self.exists() else 0
        )
        parts = max(
            self.parts, min(next_power_of_two(total_bytes / PART_BYTES), MAX_PARTS)
        )
        # The table is repartitioned when it doubles in size, which is the only case that forces a full rewrite.
        affected_parts = (
            self._touched(changes_df) if parts == self.parts else range(self.parts)
        )
        should_keep = lit(True) if delete_if is None else ~delete_if.eqNullSafe(True)
        if self.exists():
            merged_df = self._merged(
                self.read_partitions(PART, affected_parts),
                changes_df.withColumn("_stays", should_keep),
                parts,
            )
        else:
            merged_df = (
                changes_df.filter(should_keep)
                .withColumn(PART, self.layout.part(parts))
                .hint("rebalance", PART)
            )
        unchanged_folders = set(self.manifest.folders) - self._folders_of(
            PART, affected_parts
        )
        folders = [*sorted(unchanged_folders), *self.stage(merged_df, [PART])]
        self.commit(folders, merged_df.drop(PART).schema, {**notes, "parts": parts})

    def _merged(
        self, existing_df: DataFrame, changes_df: DataFrame, parts: int
    ) -> DataFrame:
        """Apply the changes to the existing rows.

        A single range shuffle on partition and key co-locates each row with its change, clusters rows for the write
        and splits large partitions.
        """
        rows = existing_df.withColumn("_stays", lit(None).cast("boolean")).unionByName(
            changes_df
        )
        partitioned_df = rows.withColumn(
            PART, self.layout.part(parts)
        ).repartitionByRange(PART, *self.keys)
        is_unchanged = count("_stays").over(Window.partitionBy(PART, *self.keys)) == 0
        return (
            partitioned_df.withColumn("_stays", coalesce("_stays", is_unchanged))
            .filter("_stays")
            .drop("_stays")
        )

    def _touched(self, rows: DataFrame) -> Sequence[int]:
        if self.parts == 1 or self.layout.column not in rows.columns:
            return range(self.parts)
        partitions_df = rows.select(self.layout.part(self.parts)).distinct()
        return [
            part for (part,) in collect_bounded(partitions_df, MAX_PARTS, "partitions")
        ]


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using a null-safe anti join on all columns of ``keys``."""
    return _null_safe_join(rows, keys, "left_anti")


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [
        col(f"held.{name}").eqNullSafe(col(f"wanted.{name}")) for name in keys.columns
    ]
    return rows.alias("held").join(
        keys.distinct().alias("wanted"), join_conditions, how
    )

"""Longest previous factor (LPF): for each suffix, the longest prefix that also occurs at an earlier position.

Suffixes that share a prefix form a suffix array interval in which every LCP is at least the length of that prefix.
The LPF is therefore the depth of the innermost interval that also contains an earlier suffix: the minimum LCP between
the suffix and the nearest earlier suffix on either side (Crochemore, Ilie and Smyth, 2008).
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from pressgauge.sources.files import materialize

# Initial partition size for scanning the suffix array, and the factor by which it grows each round.
PART = 1024


def longest_previous_factors(suffixes: DataFrame, *order: str) -> DataFrame:
    """Replace ``position`` and ``lcp`` in a complete suffix array with the LPF length, ``copied``.

    The ``order`` columns define which occurrence is earlier. Each partition resolves every suffix that has an earlier
    suffix on both sides within that partition. Only the few unresolved suffixes carry over to the next round, so no
    single task has to read a large interval.
    """
    pending = materialize(suffixes.withColumn("copied", lit(None).cast("int")))
    resolved = pending.limit(0)
    num_suffixes = pending.count()
    partition_size = 1
    while partition_size <= num_suffixes:
        partition_size *= PART
        partitions = pending.groupBy(floor(col("position") / partition_size))
        scanned = materialize(
            partitions.applyInArrow(
                _make_lpf_scanner(order, is_whole=partition_size > num_suffixes),
                pending.schema,
            )
        )
        resolved = resolved.union(scanned.filter("copied IS NOT NULL"))
        pending = scanned.filter("copied IS NULL")
    return resolved.drop("position", "lcp")


def _make_lpf_scanner(
    order: tuple[str, ...], is_whole: bool
) -> Callable[[pa.Table], pa.Table]:
    def scan_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("position")
        occurrence_order = pc.sort_indices(
            partition,
            [(name, "ascending") for name in order],
            null_placement="at_start",
        )
        lcp, lpf = _resolve_lpf(
            occurrence_order.to_numpy().argsort().tolist(),
            partition["lcp"].to_pylist(),
            is_whole,
        )
        updated_columns = {
            "lcp": pa.array(lcp, partition["lcp"].type),
            "copied": pa.array(lpf, pa.int32()),
        }
        return pa.table(
            {
                name: updated_columns.get(name, partition[name])
                for name in partition.column_names
            }
        )

    return scan_partition


def _resolve_lpf(
    ranks: list[int], lcp: list[int], is_whole: bool
) -> tuple[list[int], list[int | None]]:
    """Return updated LCP and LPF values by repeatedly popping suffixes that occur later than both neighbours.

    A popped suffix takes the larger of its two LCPs as its LPF, and the smaller becomes the LCP of its neighbours.
    The LCP beyond either end of the complete array is zero. Beyond the ends of a partition it is unknown, so suffixes
    that depend on it stay unresolved.
    """
    sentinel = -1 if is_whole else len(ranks)
    ranks = [sentinel, *ranks, sentinel]
    lcp = [0, *lcp, 0]
    lpf, stack = [None] * len(ranks), []
    for index, rank in enumerate(ranks):
        while len(stack) > 1 and ranks[stack[-2]] < ranks[stack[-1]] > rank:
            peak = stack.pop()
            lcp[index], lpf[peak] = sorted((lcp[peak], lcp[index]))
        stack.append(index)
    return lcp[1:-1], lpf[1:-1]

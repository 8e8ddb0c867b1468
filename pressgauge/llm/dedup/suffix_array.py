"""Build a generalized suffix array and its longest common prefix (LCP) array by distributed prefix doubling.

Suffixes are first ranked by their leading ``HEAD_LENGTH`` symbols. Each round then ranks them by their own rank and
that of the suffix one prefix length ahead, which doubles the prefix length (Manber and Myers, 1993). Only distinct
rank pairs are sorted, so a prefix shared by many suffixes takes a single row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    get,
    inline,
    lead,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from pressgauge.llm.ordering import with_row_number, with_ordered_id
from pressgauge.sources.files import materialize

HEAD_LENGTH = 4


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return one row per suffix of the ``symbols`` of each distinct ``sequence``.

    Each row has the ``sequence``, the ``offset``, the zero-based ``position`` in sorted order, and ``lcp``, the length
    of the prefix shared with the previous suffix. Ties between equal suffixes are broken by sequence.
    """
    rounds = _run_prefix_doubling(sequences)
    sorted_suffixes = with_row_number(
        reduce(DataFrame.union, rounds), "position", "ranks", "sequence"
    )
    previous_suffix = struct("sequence", "offset", "length", "head").alias("before")
    adjacent_pairs = sorted_suffixes.join(
        sorted_suffixes.select(
            (col("position") + 1).alias("position"), previous_suffix
        ),
        "position",
        "left",
    )
    adjacent_pairs = materialize(
        adjacent_pairs.withColumn(
            "lcp", _common_prefix_length(col("head"), col("before.head"))
        )
    )
    columns = "sequence", "offset", "position", "lcp"
    extended_pairs = _extend_lcp(
        adjacent_pairs.filter(col("lcp") == HEAD_LENGTH).select(
            *columns, "length", "before"
        ),
        rounds,
    )
    return (
        adjacent_pairs.filter(col("lcp") < HEAD_LENGTH)
        .select(*columns)
        .union(extended_pairs.select(*columns))
    )


def _run_prefix_doubling(sequences: DataFrame) -> list[DataFrame]:
    """Return the suffixes that finished in each round, with their ``ranks`` from every round until fully compared.

    A sequence finishes once each of its suffixes is unique or fully compared. The ranks accumulated up to that point
    determine the sort order.
    """

    def to_suffix_struct(_: Column, offset: Column) -> Column:
        length = size("symbols") - offset
        head = F.slice("symbols", offset + 1, HEAD_LENGTH)
        return struct(
            offset.alias("offset"), length.alias("length"), head.alias("head")
        )

    active = sequences.select(
        "sequence", inline(transform("symbols", to_suffix_struct))
    )
    active = active.withColumns(
        {"ranks": array().cast("array<long>"), "key": col("head")}
    )
    sequence_window = Window.partitionBy("sequence")
    finished = []
    compared_length = 0
    prefix_length = HEAD_LENGTH
    while True:
        key_ranks = with_ordered_id(active.groupBy("key").count(), "rank", "key")
        is_tied = (col("count") > 1) & (col("length") >= prefix_length)
        next_rank = coalesce(
            lead("rank", prefix_length).over(sequence_window.orderBy("offset")), lit(-1)
        )
        ranks = when(
            col("length") >= compared_length, array_append("ranks", col("rank"))
        ).otherwise(col("ranks"))
        updated_columns = {
            "ranks": ranks,
            "key": array("rank", next_rank),
            "open": F.max(is_tied).over(sequence_window),
        }
        ranked = materialize(
            active.join(key_ranks, "key")
            .withColumns(updated_columns)
            .drop("rank", "count")
        )
        finished.append(ranked.filter("not open").drop("key", "open"))
        active = ranked.filter("open").drop("open")
        compared_length = prefix_length
        prefix_length = 2 * prefix_length
        if active.isEmpty():
            return finished


def _extend_lcp(pairs: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """Extend ``lcp`` for adjacent suffixes with equal heads, advancing by a round's prefix length where ranks match."""
    if len(rounds) == 1:
        return pairs

    def join_values_at_lcp(df: DataFrame, value: Column, level: int) -> DataFrame:
        # The heads are equal, so neither sequence finished in the first round.
        suffixes = reduce(DataFrame.union, rounds[max(level, 1) :])
        for output_column, column_prefix in (("mine", ""), ("theirs", "before.")):
            join_key = struct(
                col(f"{column_prefix}sequence"),
                (col(f"{column_prefix}offset") + col("lcp")).alias("offset"),
            )
            lookup = suffixes.select(
                struct("sequence", "offset").alias("at"), value.alias(output_column)
            )
            df = df.withColumn("at", join_key).join(lookup, "at", "left")
        return df

    for level in reversed(range(len(rounds) - 1)):
        increment = when(col("mine") == col("theirs"), HEAD_LENGTH << level).otherwise(
            0
        )
        pairs = (
            join_values_at_lcp(pairs, get("ranks", level), level)
            .withColumn("lcp", col("lcp") + increment)
            .select(*pairs.columns)
        )
    lcp = least(
        col("lcp") + _common_prefix_length(col("mine"), col("theirs")),
        "length",
        "before.length",
    )
    return join_values_at_lcp(pairs, col("head"), 0).withColumn("lcp", lcp)


def _common_prefix_length(head: Column, other_head: Column) -> Column:
    length = lit(HEAD_LENGTH)
    for index in reversed(range(HEAD_LENGTH)):
        length = when(get(head, index) == get(other_head, index), length).otherwise(
            index
        )
    return length

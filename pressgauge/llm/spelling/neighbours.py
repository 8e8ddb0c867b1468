"""Find each word's neighbours at edit distance 1 in a vocabulary that is too large for a single index.

A blocking key splits the vocabulary into candidate groups so that each neighbour pair belongs to exactly one. A group
covers the pairs whose shorter word has ``length`` letters and whose first mismatch is in ``[start, stop)``. Its words
have ``length`` or ``length + 1`` letters and share all letters ``outside`` that range. Oversized groups are split by
halving the range, which also handles skew from very common prefixes or suffixes.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, char_length, col, explode, expr, inline, struct

from pressgauge.llm import ragged
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.llm.spelling.bit_index import PositionIndex
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import cores

GROUP_KEY = ("length", "start", "stop", "outside")
# Maximum words per index, and therefore per group. Small groups share an index.
INDEX_WORDS = 4096
# Target number of words per UDF call.
SHARD_WORDS = 250_000


def find_nearest_words(
    vocabulary: DataFrame, max_index_words: int = INDEX_WORDS
) -> DataFrame:
    """Return each ``word`` with neighbours, their number ``n_near``, the most frequent ``rival`` and its count ``rival_n``.

    ``vocabulary`` is a materialized table of distinct words and their counts ``n``. Frequency ties are broken by
    code-point order. Neighbours are counted directly in the bitsets, so pairs are never expanded into rows.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        # Sort each group by descending count so that a word's first neighbour is its most frequent one.
        shard = shard.sort_by(
            [
                *((name, "ascending") for name in GROUP_KEY),
                ("n", "descending"),
                ("word", "ascending"),
            ]
        )
        group_sizes = _group_sizes(shard)
        offsets = ragged.offsets_from_lengths(group_sizes)
        results = []
        for start, stop in ragged.groups(group_sizes, max_index_words):
            batch = shard.slice(offsets[start], offsets[stop] - offsets[start])
            index = PositionIndex(
                batch["inside"].combine_chunks(), batch["width"][0].as_py()
            )
            counts, top_neighbour_idx = index.near_words(
                group_sizes[start:stop],
                pc.equal(batch["stop"], batch["length"]).to_numpy(),
            )
            columns = [
                batch["word"],
                counts,
                *batch.select(["word", "n"]).take(top_neighbour_idx).columns,
            ]
            results.append(
                pa.table(columns, names=["word", "n_near", "rival", "rival_n"]).filter(
                    counts > 0
                )
            )
        return pa.concat_tables(results)

    candidates_df = _build_candidate_groups(vocabulary, max_index_words)
    n_shards = max(
        cores(vocabulary.sparkSession), math.ceil(candidates_df.count() / SHARD_WORDS)
    )
    sharded_df = candidates_df.selectExpr(
        "*",
        "stop - start AS width",
        "substring(word, start + 1, char_length(word) - length + stop - start) AS inside",
        f"pmod(xxhash64({', '.join(GROUP_KEY)}), {n_shards}) AS shard",
    )
    schema = "word string, n_near long, rival string, rival_n long"
    per_group_df = sharded_df.groupBy("width", "shard").applyInArrow(
        search_shard, schema
    )
    top_neighbour = F.min(struct(-col("rival_n"), "rival")).rival.alias("rival")
    return per_group_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        top_neighbour,
        F.max("rival_n").alias("rival_n"),
    )


def _build_candidate_groups(vocabulary: DataFrame, max_group_size: int) -> DataFrame:
    """Return one row per word and candidate group. Single-position groups are bounded by the alphabet size."""
    word_length = char_length("word")
    by_length_df = vocabulary.select(
        "word", "n", explode(array(word_length, word_length - 1)).alias("length")
    )
    pending_df = _with_blocking_key(
        by_length_df.selectExpr("*", "0 AS start", "length AS stop")
    )
    finalized_df = pending_df.limit(0)
    midpoint = ((col("start") + col("stop")) / 2).cast("int")
    half_ranges = array(
        struct("start", midpoint.alias("stop")), struct(midpoint.alias("start"), "stop")
    )
    while True:
        group_sizes_df = (
            pending_df.filter("stop - start > 1").groupBy(*GROUP_KEY).count()
        )
        oversized_df = materialize_lookup_table(
            group_sizes_df.filter(col("count") > max_group_size).drop("count")
        )
        if oversized_df.isEmpty():
            return finalized_df.unionByName(pending_df)
        finalized_df = finalized_df.unionByName(
            pending_df.join(oversized_df, list(GROUP_KEY), "left_anti")
        )
        split_df = pending_df.join(oversized_df, list(GROUP_KEY), "left_semi").select(
            "word", "n", "length", inline(half_ranges)
        )
        pending_df = materialize(_with_blocking_key(split_df))


def _with_blocking_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "outside", expr("concat(left(word, start), right(word, length - stop))")
    )


def _group_sizes(sorted_table: pa.Table) -> np.ndarray:
    key_changes = [
        pc.not_equal(sorted_table[name][1:], sorted_table[name][:-1]).to_numpy()
        for name in GROUP_KEY
    ]
    return np.diff(
        np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0), [True]]))
    )

"""Exact Jaccard set similarity joins over rows containing a ``node`` and its distinct ``elements``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from pressgauge.llm.dedup.overlaps import intersection_sizes
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.llm.ordering import with_ordered_id
from pressgauge.operators.keys import tiled_join
from pressgauge.sources.files import materialize

# Relax bounds by this amount so that floating-point rounding never drops a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9
BLOCK_SETS = 512
TILE_KEY = ("high_block", "low_block")


def filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``node`` and ``partner`` pairs whose sets have a Jaccard similarity of at least ``threshold``."""
    partner_sets = sets.select(
        col("node").alias("partner"), col("elements").alias("partner_elements")
    )
    # Partners repeat across pairs. Joining them first keeps identical sets adjacent, so they compress in the shuffle.
    joined = pairs.join(partner_sets, "partner").join(sets, "node")
    overlap = F.size(array_intersect("elements", "partner_elements"))
    min_overlap = _min_required_overlap(
        F.size("elements"), F.size("partner_elements"), threshold
    )
    return joined.filter(overlap >= min_overlap).select("node", "partner")


def find_cross_cluster_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return all similar pairs with different ``root`` values, with the larger id as ``node``, the other ``partner``.

    Sets are sorted by their minimum element and split into blocks, which co-locates sets with high overlap. A tile is a
    pair of blocks. It receives one copy of each set that may have a match in the opposite block and compares them all
    in memory. Candidate pairs are therefore never materialized as rows, even when many texts share a template.
    """

    def compare_tile(tile_key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        sides = [
            members.filter(pc.equal(members["block"], block)) for block in tile_key
        ]
        elements = [side["elements"].combine_chunks() for side in sides]
        left_sizes, right_sizes = (side.value_lengths().to_numpy() for side in elements)
        left_indices, right_indices = np.nonzero(
            intersection_sizes(*elements)
            >= _min_required_overlap(left_sizes[:, None], right_sizes, threshold)
        )
        (nodes, partners), (roots, partner_roots) = (
            (
                sides[0][name].to_numpy()[left_indices],
                sides[1][name].to_numpy()[right_indices],
            )
            for name in ("node", "root")
        )
        # Comparing a block with itself finds each pair in both directions, so keep only one.
        keep_mask = (roots != partner_roots) & (
            (nodes > partners) | (tile_key[0] != tile_key[1])
        )
        return pa.table(
            {
                "node": np.maximum(nodes, partners),
                "partner": np.minimum(nodes, partners),
            }
        ).filter(keep_mask)

    if (prefixes := materialize(_filter_prefixes(sets, threshold))).isEmpty():
        return prefixes.selectExpr("node", "node AS partner")
    ordered_nodes = with_ordered_id(
        sets.select("node", array_min("elements").alias("least")),
        "place",
        "least",
        "node",
    )
    blocks = materialize_lookup_table(
        ordered_nodes.selectExpr("node", f"place DIV {BLOCK_SETS} AS block"),
        stored=True,
    )
    tile_assignments = materialize(
        _assign_tiles(materialize(prefixes.join(blocks, "node")), threshold)
    )
    members = tile_assignments.join(sets.select("node", "root", "elements"), "node")
    return members.groupBy(*TILE_KEY).applyInArrow(
        compare_tile, "node long, partner long"
    )


def _assign_tiles(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return each ``node`` and its ``block`` once for every tile in which it may have a match.

    Each prefix element is joined to a summary of each block containing it, and must satisfy the overlap bounds against
    the best-case set in that block. Sets in an element's heaviest cluster are never joined to each other.
    """
    size = col("size")
    remaining = col("left")
    join_keys = ["element", "in_heaviest"]
    block_summaries = prefixes.groupBy(
        *join_keys, col("block").alias("other_block")
    ).agg(
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
        F.min(size).alias("least_size"),
        F.max(remaining - _min_required_overlap(size, lit(0), threshold)).alias(
            "most_spare"
        ),
    )
    probe_flags = explode(
        when(col("in_heaviest"), lit([False])).otherwise(lit([False, True]))
    )
    candidates = tiled_join(
        prefixes.withColumn("in_heaviest", probe_flags),
        materialize(block_summaries),
        join_keys,
    ).filter(
        ~col("root").eqNullSafe(col("only_root"))
        & (remaining >= _min_required_overlap(size, col("least_size"), threshold))
        & (col("most_spare") >= _min_required_overlap(size, lit(0), threshold))
    )
    tile_key = greatest("block", "other_block"), least("block", "other_block")
    return (
        candidates.select(*tile_key, "block", "node")
        .toDF(*TILE_KEY, "block", "node")
        .distinct()
    )


def _filter_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix elements that could be a set's first overlap with a similar set in another cluster.

    ``in_heaviest`` flags sets in the element's heaviest cluster, the one with the most prefixes containing it.

    This is prefix filtering with a positional bound (Xiao et al., 2008). Elements are sorted rarest first, and two sets
    can only be similar if both have enough elements remaining (``left``) from their first common element onwards.
    Elements confined to one cluster count as unshared. This avoids a quadratic number of candidates from passages
    common to many texts or from large clusters that are already connected.
    """
    prefixes = materialize(_build_prefixes(sets, threshold))
    size, remaining = col("size"), col("left")
    # The smaller set in a pair must share a larger fraction of its elements, so its prefix is shorter.
    min_size = F.min(
        when(remaining >= _min_required_overlap(size, size, threshold), size)
    ).alias("smallest")
    root_stats = prefixes.groupBy("element", "root").agg(
        count("*").alias("sets"), min_size
    )
    heaviest_root = F.max(struct("sets", "root")).root.alias("heaviest")
    aggregations = (
        count("*").alias("roots"),
        F.min("smallest").alias("smallest"),
        heaviest_root,
    )
    element_stats = root_stats.groupBy("element").agg(*aggregations)
    element_stats = materialize_lookup_table(element_stats.filter("roots > 1"))
    candidates = prefixes.join(element_stats, "element").filter(
        remaining >= _min_required_overlap(size, col("smallest"), threshold)
    )
    return candidates.selectExpr(
        "element", "node", "root", "size", "`left`", "root = heaviest AS in_heaviest"
    )


def _build_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's rarest cross-cluster elements, for as long as enough remain (``left``) to reach the threshold."""
    set_elements = sets.select(
        "node",
        "root",
        F.size("elements").alias("size"),
        explode("elements").alias("element"),
    )
    is_cross_cluster = (F.min("root") < F.max("root")).alias("mixed")
    element_frequencies = (
        set_elements.groupBy("element")
        .agg(count("*").alias("frequency"), is_cross_cluster)
        .filter("mixed")
        .drop("mixed")
    )
    shared_elements = set_elements.join(
        materialize_lookup_table(element_frequencies), "element"
    )
    rarest_first = sort_array(collect_list(struct("frequency", "element"))).element
    sorted_sets = shared_elements.groupBy("node", "root", "size").agg(
        rarest_first.alias("shared")
    )
    prefix_length = (
        F.size("shared")
        - ceil(col("size") * (threshold - ROUNDING_TOLERANCE)).cast("int")
        + 1
    )
    prefix = posexplode(F.slice("shared", 1, greatest(prefix_length, lit(0)))).alias(
        "place", "element"
    )
    prefix_rows = sorted_sets.withColumn("left", F.size("shared")).select(
        "node", "root", "size", "left", prefix
    )
    return prefix_rows.withColumn("left", col("left") - col("place")).drop("place")


def _min_required_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return (size + other_size) * (threshold / (1 + threshold) - ROUNDING_TOLERANCE)

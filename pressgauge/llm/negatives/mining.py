"""Hard negative mining using a secondary sort.

Every anchor is scored against every row. Pairs are packed into (anchor, descending score, id) keys and sorted by the
shuffle. A single streaming pass then opens a score window at each positive and emits the negatives that fall into it.

Each tile prunes its pairs locally and shuffles only the top few per window. Pruning requires the windows, so a first
pass over the tiles finds the positives. The result is identical to sorting all pairs.
"""

import zlib
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from pressgauge.llm import ragged
from pressgauge.llm.negatives.tiles import AnchorScores, Tiling
from pressgauge.llm.negatives.windows import (
    ANCHOR_BYTES,
    MiningConfig,
    pack_sort_key,
    scan_windows,
)
from pressgauge.session import MAX_PARTITIONS
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import cores

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Vector components per block of anchors or rows, and the per-row overhead of the id and label in the same unit.
BLOCK_CELLS, ROW_CELLS = 1 << 21, 4
KEYS_PER_TASK = 500_000
# The inner product of two vectors with squared norms below this cannot overflow 64 bits.
MAX_SQUARED_NORM = 9.2e18


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    hardness: MiningConfig = MiningConfig(),
    scale: int = 256,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return one row per triplet: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``, and ``is_anchor`` is a predicate on its rows. Each
    component ``x`` is quantized to ``floor(scale * x)``, and a score is the exact integer inner product with the
    anchor. Ties go to the smaller id. A negative may pair with several positives; an empty window yields no rows.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or its score with itself
    would overflow 64 bits. Vectors may have any length: shorter ones, including empty ones, are zero-padded. Rows are
    deduplicated by id, keeping the smallest by label and vector. Empty input returns no rows, and other columns are
    ignored.
    """
    vectors = materialize(_prepare_vectors(embeddings, is_anchor, scale))
    cells = F.size("vector") + ROW_CELLS
    size_aggs = (
        count_if("is_anchor"),
        F.sum(when(col("is_anchor"), cells)),
        F.sum(cells),
    )
    anchor_count, anchor_cells, row_cells = (
        size or 0 for size in vectors.agg(*size_aggs).first()
    )
    num_cores = cores(embeddings.sparkSession)
    tiling = Tiling.of(anchor_cells, row_cells, block_cells, num_cores)
    anchors = materialize(vectors.filter("is_anchor").drop("is_anchor"))
    rows = vectors.drop("is_anchor")

    rank = row_number().over(
        Window.partitionBy("anchor_id").orderBy(desc("score"), "id")
    )
    candidates = tiling.pairs(anchors, rows, partial(_select_top_positives, hardness))
    positives = materialize(
        candidates.withColumn("place", rank).filter(col("place") <= hardness.positives)
    )
    windows = positives.groupBy(col("anchor_id").alias("id")).agg(
        collect_list("score").alias("positive_scores")
    )
    negatives = tiling.pairs(
        anchors.join(windows, "id"), rows, partial(_select_window_candidates, hardness)
    )

    max_keys = (
        anchor_count * hardness.positives * (1 + hardness.negatives * tiling.row_blocks)
    )
    num_partitions = max(num_cores, min(max_keys // KEYS_PER_TASK, MAX_PARTITIONS))
    tagged_pairs = positives.withColumn(
        "is_negative", lit(False)
    ), negatives.withColumn("is_negative", lit(True))
    return build_triplets_from_pairs(
        DataFrame.unionByName(*tagged_pairs, allowMissingColumns=True),
        hardness,
        num_partitions,
    )


def build_triplets_from_pairs(
    pairs: DataFrame, hardness: MiningConfig, num_partitions: int
) -> DataFrame:
    """Build triplets from any scorer's pairs, given as ``anchor_id``, integer ``score``, ``is_negative`` and ``id``."""
    keys = pairs.select("anchor_id", "score", "is_negative", "id").rdd.map(
        lambda pair: (pack_sort_key(*pair), None)
    )
    sorted_rdd = keys.repartitionAndSortWithinPartitions(
        num_partitions, lambda key: zlib.crc32(key[:ANCHOR_BYTES])
    ).keys()
    triplets = sorted_rdd.mapPartitions(
        lambda sorted_keys: map(tuple, scan_windows(sorted_keys, hardness))
    )
    return pairs.sparkSession.createDataFrame(
        triplets, TRIPLET_SCHEMA, verifySchema=False
    )


def _prepare_vectors(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return ``id``, ``label``, the quantized ``vector`` and ``is_anchor`` of the valid rows, deduplicated by id."""
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # A null, NaN or infinite component also makes this sum fail the overflow check.
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm_bound < MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda value: floor(value))
    row = struct(
        "label", vector.alias("vector"), is_anchor.eqNullSafe(True).alias("is_anchor")
    )
    by_id = embeddings.filter(is_valid).groupBy(col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min(row).alias("row")).select("id", "row.*")


def _select_top_positives(hardness: MiningConfig, scored: AnchorScores) -> np.ndarray:
    return scored.best_first(scored.same_label & (scored.ids != scored.anchor["id"]))[
        : hardness.positives
    ]


def _select_window_candidates(
    hardness: MiningConfig, scored: AnchorScores
) -> np.ndarray:
    lower, upper = np.array(
        [hardness.window(score) for score in scored.anchor["positive_scores"]]
    ).T
    indices = scored.best_first(
        ~scored.same_label
        & (scored.scores >= lower.min())
        & (scored.scores <= upper.max())
    )
    negated_scores = -scored.scores[indices]
    starts = np.searchsorted(negated_scores, -upper)
    ends = np.searchsorted(negated_scores, -lower, side="right")
    return indices[
        np.unique(
            ragged.concat_ranges(starts, np.clip(ends - starts, 0, hardness.negatives))
        )
    ]

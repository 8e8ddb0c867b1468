"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source has a target word count. Every document first gets one copy for each time its whole source fits in the
target. For the remainder, documents are ranked by the odds of a uniform draw divided by their inclusion odds, and the
lowest ranks that fit the remaining word budget are sampled. The sample size is therefore fixed rather than random.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from pressgauge.llm.corpus import WORD_PATTERN, uniform, sanitize_text
from pressgauge.llm.ordering import with_row_number
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import (
    MAX_KEY_LIST_BYTES,
    broadcast_if_small,
    repartition_if_small,
)

# Each source's ranks are split into this many roughly equal ranges, so they can be sorted in parallel.
NUM_RANK_RANGES = 1024


@dataclass(frozen=True)
class MixSettings:
    """Size and sampling parameters of the mix.

    ``share`` is the size of the mix relative to the corpus, and no document is sampled more than ``max_copies`` times.
    The probability of an extra copy is proportional to ``size ** size_power``: 0 is uniform sampling, and 1 is
    sampling proportional to size. ``slack`` is the fraction of a target by which a single document may overshoot it.
    """

    share: float = 1.0
    max_copies: int = 3
    size_power: float = 0.25
    slack: float = 0.02
    seed: int = 42


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), "place", col("source").asc_nulls_last()
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def allocate_copies(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each input row.

    The mix is divided among sources by their ``weight`` in ``weights``; unlisted sources get nothing. A target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed to the others. The random draw
    depends only on the seed and each document's id and size, so reruns are deterministic.

    Null is treated as a regular source. A null or empty text has size 0 and gets only the whole copies. A text that
    exceeds the remaining word budget is skipped in favor of later ranks that fit. Rows with the same id (including
    null) and size tie, and are sampled or dropped together. Empty input returns no rows, and other columns are ignored.
    """
    sizes = materialize(_compute_document_sizes(documents))
    with_plan = _join_on_source(sizes, _build_sampling_plan(sizes, weights, settings))
    return with_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _num_copies(settings).alias("copies"),
    )


def resample_documents(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each row, with all columns unchanged, as often as ``allocate_copies`` assigns. Texts are not shuffled."""
    plan = _build_sampling_plan(
        materialize(_compute_document_sizes(documents)), weights, settings
    )
    with_plan = _join_on_source(
        _compute_document_sizes(documents, struct("*").alias("row")), plan
    )
    return with_plan.select(inline(array_repeat("row", _num_copies(settings))))


def _compute_document_sizes(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    return repartition_if_small(documents).select(
        "doc_id", "source", size.alias("size"), *extra_cols
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source with the parameters that determine a document's copies from its id and size."""
    plan = _compute_source_targets(sizes, weights, settings)
    ranked = _join_on_source(sizes, plan).withColumn("rank", _sampling_rank(settings))
    within_budget = _cumulative_word_counts(ranked).filter(
        col("through") <= col("remainder")
    )
    cutoffs = within_budget.groupBy("source").agg(
        F.max("rank").alias("cutoff"), F.max("through").alias("filled")
    )
    plan = _join_on_source(plan, cutoffs, "left").fillna({"cutoff": -1.0, "filled": 0})
    plan = materialize(plan.withColumn("gap", col("remainder") - col("filled")))

    # The first document over budget may be very long, so fill the gap with later-ranked documents that are short enough.
    ranked = _join_on_source(sizes, plan).withColumn("rank", _sampling_rank(settings))
    candidates = ranked.filter(
        (col("rank") > col("cutoff")) & _fits_gap(settings)
    ).withColumn("remainder", col("gap"))
    gap_fillers = _cumulative_word_counts(candidates).filter(
        col("through") - col("words") / 2 < col("remainder")
    )
    return materialize(
        _join_on_source(
            plan,
            gap_fillers.groupBy("source").agg(F.max("rank").alias("gap_cutoff")),
            "left",
        )
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` and split it into ``whole`` copies and a ``remainder`` in words."""
    # A decimal sum is exact, so the inclusion probabilities do not depend on task completion order.
    moment = F.sum(F.pow("size", 1 + settings.size_power).cast("decimal(28,3)")).cast(
        "double"
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), moment.alias("moment")
    )
    valid_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        _join_on_source(totals, valid_weights, "left").fillna({"weight": 0.0})
    )

    size = col("source_size")
    target = least(
        col("weight") * _solve_words_per_weight(sources, settings),
        settings.max_copies * size,
    )
    whole_copies = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.withColumns(
        {
            "target": target,
            "whole": whole_copies,
            "remainder": target - whole_copies * size,
        }
    )


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Find the words per unit of weight by water-filling: redistribute until no further source exceeds its cap."""
    level = 0.0
    cap = settings.max_copies * col("source_size")
    while True:
        is_capped = col("weight") * level > cap
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (
                next_level := (settings.share * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level


def _sampling_rank(settings: MixSettings) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, and null if it is impossible."""
    inclusion_prob = try_divide(
        col("remainder") * F.pow("size", settings.size_power), "moment"
    )
    draw = uniform(settings.seed, "doc_id", "size")
    return when(
        col("size") > 0,
        try_divide(
            draw / (1 - draw) * greatest(1 - inclusion_prob, lit(0.0)), inclusion_prob
        ),
    )


def _cumulative_word_counts(ranked: DataFrame) -> DataFrame:
    """Return ``words`` and their running total ``through`` per source and rank. No task sorts a whole source."""
    # Scaled by the source's typical odds, ranks are distributed roughly like uniform odds, which balances the ranges.
    rate = col("target") / col("source_size") - col("whole")
    scaled_rank = col("rank") * rate
    rank_range = floor(
        NUM_RANK_RANGES * (1 - try_divide(1 - rate, 1 - rate + scaled_rank))
    ).alias("range")
    eligible = ranked.filter(col("rank").isNotNull())
    rank_totals = eligible.groupBy("source", "remainder", rank_range, "rank").agg(
        F.sum("size").alias("words")
    )

    range_totals = rank_totals.groupBy("source", "range").agg(
        F.sum("words").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("words")
    offsets = range_totals.select("source", "range", preceding_words.alias("words"))
    # Each range starts with a null-rank offset row that holds the word count of all preceding ranges.
    range_window = Window.partitionBy("source", "range").orderBy(
        col("rank").asc_nulls_first()
    )
    cumulative = rank_totals.unionByName(offsets, allowMissingColumns=True).withColumn(
        "through", F.sum("words").over(range_window)
    )
    return cumulative.filter(col("rank").isNotNull())


def _fits_gap(settings: MixSettings) -> Column:
    return col("size") <= col("gap") + settings.slack * col("target")


def _num_copies(settings: MixSettings) -> Column:
    cutoff = greatest("cutoff", when(_fits_gap(settings), col("gap_cutoff")))
    return (
        col("whole") + when(_sampling_rank(settings) <= cutoff, 1).otherwise(0)
    ).cast("int")


def _join_on_source(
    df: DataFrame, by_source: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup = broadcast_if_small(
        by_source.withColumnRenamed("source", "other_source"), MAX_KEY_LIST_BYTES
    )
    return df.join(lookup, col("source").eqNullSafe(col("other_source")), how).drop(
        "other_source"
    )

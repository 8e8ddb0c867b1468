"""Tests for source targets against hand-computed values and for sampling against a rank-sorted reference."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from pressgauge.llm.corpus import uniform
from pressgauge.llm.mixing import (
    MixSettings,
    allocate_copies,
    cyclic_weights,
    resample_documents,
)
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    WORD_PATTERN,
    collect_dicts,
    documents,
    make_edge_case_rows,
)

SETTINGS = MixSettings(size_power=1.0)


@pytest.fixture(scope="module")
def allotted(spark) -> pd.DataFrame:
    """Return the allocation for sources B, a, b and null, with 600, 30,000, 18,000 and 11,400 words respectively."""
    sources = ["B"] * 40 + ["a"] * 2000 + ["b"] * 1200 + [None] * 760
    corpus_df = documents(
        spark,
        [(n, "w " * (10 + 10 * (n % 2)), source) for n, source in enumerate(sources)],
    )
    allocation_df = allocate_copies(
        corpus_df.repartition(5), cyclic_weights(corpus_df, (5, 2, 1)), SETTINGS
    ).fillna({"source": "null"})
    return (
        allocation_df.withColumn("draw", uniform(SETTINGS.seed, "doc_id", "size"))
        .toArrow()
        .to_pandas()
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(allotted):
    # B is capped at 1,800. Five eighths of the remainder would be 36,375, so null is capped at 34,200, leaving 24,000.
    expected = {"B": 1_800, "a": 16_000, "b": 8_000, "null": 34_200}
    assert allotted.groupby("source").target.first().to_dict() == pytest.approx(
        expected
    )
    sampled_words = (allotted["size"] * allotted.copies).groupby(allotted.source).sum()
    assert sampled_words.to_dict() == pytest.approx(expected, abs=10)


@pytest.mark.parametrize("source", ["a", "b"])
def test_sample_selects_lowest_ranks_and_matches_inclusion_probabilities(
    allotted, source
):
    rows = allotted[allotted.source == source]
    probability = rows.target * rows["size"] / (rows["size"] ** 2).sum()
    rank = rows.draw / (1 - rows.draw) / (probability / (1 - probability))
    assert rows.copies[rank.sort_values().index].is_monotonic_decreasing
    assert (rows.copies - probability).groupby(rows["size"]).mean().abs().max() < 0.04


def reference_copy_counts(rows: pd.DataFrame) -> pd.Series:
    """Compute copy counts for one source under the default settings by scanning its documents in rank order."""
    size, target = rows["size"], rows.target.iloc[0]
    full_epochs, remaining = divmod(target, size.sum())
    probability = remaining * size**0.25 / (size**1.25).sum()
    copies = pd.Series(int(full_epochs), rows.index)
    queue = list(
        (rows.draw / (1 - rows.draw) * (1 - probability) / probability)
        .sort_values()
        .index
    )
    while size[queue[0]] <= remaining:
        copies[queue[0]] += 1
        remaining -= size[queue.pop(0)]
    for idx in [idx for idx in queue if size[idx] <= remaining + 0.02 * target]:
        if size[idx] / 2 >= remaining:
            break
        copies[idx] += 1
        remaining -= size[idx]
    return copies


def test_allocation_matches_reference_when_long_texts_leave_a_shortfall(spark):
    rows = [
        (n, "w " * (600 if n % 7 == 0 else 20 + n % 50), f"source {n % 12}")
        for n in range(720)
    ]
    corpus_df = documents(spark, rows)
    settings = MixSettings(share=1.3)
    allocation = allocate_copies(corpus_df, cyclic_weights(corpus_df, (1,)), settings)
    allocation = (
        allocation.withColumn("draw", uniform(settings.seed, "doc_id", "size"))
        .toArrow()
        .to_pandas()
    )
    for _, source_rows in allocation.groupby("source"):
        assert list(source_rows.copies) == list(reference_copy_counts(source_rows))


def test_allocates_and_resamples_edge_case_rows_preserving_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "w " * 100_000, "long"),
        *((n, "w " * n, "long") for n in range(2, 40)),
        (50, "", "void"),
    ]
    corpus_df = documents(spark, rows)
    weights_df = cyclic_weights(corpus_df, (1, 1, 5))
    allocation = collect_dicts(allocate_copies(corpus_df, weights_df))
    assert Counter((row["doc_id"], row["size"]) for row in allocation) == Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, *_ in rows
    )
    assert {row["copies"] for row in allocation if row["source"] is None} == {3}
    mixed_df = resample_documents(corpus_df.repartition(3), weights_df)
    assert mixed_df.columns == corpus_df.columns and set(
        collect_sorted_tuples(mixed_df)
    ) <= set(collect_sorted_tuples(corpus_df))
    expected = [row["doc_id"] for row in allocation for _ in range(row["copies"])]
    assert Counter(row[0] for row in collect_sorted_tuples(mixed_df)) == Counter(
        expected
    )


def test_empty_corpus_or_weights_return_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_dicts(allocate_copies(empty_df, cyclic_weights(empty_df, (1,)))) == []
    )
    empty_weights_df = empty_df.select("source", lit(1).alias("weight"))
    assert resample_documents(
        documents(spark, [(1, "a b", "s")]), empty_weights_df
    ).isEmpty()

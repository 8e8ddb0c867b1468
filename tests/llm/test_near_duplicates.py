"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pressgauge.llm.dedup import overlaps, set_join
from pressgauge.llm.dedup.components import connected_components
from pressgauge.llm.dedup.darts import compute_dart_signatures
from pressgauge.llm.dedup.near_duplicates import (
    deduplicate_documents,
    find_duplicate_clusters,
)
from pressgauge.llm.words import hash_integers
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    WORD_PATTERN,
    collect_dicts,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    sort_rows,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_similar(left: Counter, right: Counter) -> bool:
    return (
        not left.keys().isdisjoint(right)
        and 5 * (left & right).total() >= 4 * (left | right).total()
    )


def reference_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    doc_words = [WORD_PATTERN.findall((text or "").lower()) for _, text in rows]
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in doc_words
    ]
    indices = range(len(rows))
    edges = (
        (i, j)
        for i, j in itertools.combinations(indices, 2)
        if is_similar(shingles[i], shingles[j])
    )
    roots = reference_connected_components(indices, edges)
    members = [[rows[j][0] for j in indices if roots[j] == roots[i]] for i in indices]
    return [
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, members)
    ]


@pytest.mark.parametrize("scale", [0.02, 1, 40])
def test_signature_collision_rate_matches_weighted_jaccard(scale):
    weights = scale * np.random.default_rng(0).uniform(0.1, 3, (2, 30))
    elements = hash_integers(np.tile(np.arange(30), 2))
    signatures = compute_dart_signatures(
        elements, weights.ravel(), np.array([30, 30]), length=4096
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.025
    )
    np.testing.assert_array_equal(
        compute_dart_signatures(elements[:30], weights[1], np.array([30]), 4096)[0],
        signatures[1],
    )


def test_clusters_match_pairwise_reference(spark):
    rng = random.Random(0)
    original = make_text(200, 1)
    passage = make_text(90, 2)
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, seed: replace_random_words(text, 4, seed),
            initial=make_text(200, 3),
        )
    )
    star = [
        replace_random_words(original, rng.randint(1, 5), seed) for seed in range(60)
    ]
    overlapping = [
        f"{make_text(rng.randint(5, 40), seed)} {passage}" for seed in range(100, 150)
    ]
    # The first pair is exactly at the threshold (40 of 50 shingles); the second is just below it.
    borderline = [
        " ".join(make_text(54, seed).split()[:num_words])
        for seed, num_words in ((4, 54), (4, 44), (5, 54), (5, 43))
    ]
    repeats = [
        "a b c d e f " * 2,
        "a b c d e f " * 20,
        "A B C D E F\n" * 21,
        *[original] * 30,
    ]
    texts = [*chain, *star, *overlapping, *borderline, *repeats]
    rows = [*zip(rng.sample(range(900), len(texts)), texts), *make_edge_case_rows()]
    assert collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, rows))
    ) == sort_rows(reference_duplicate_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    long_text = make_text(80_000, 0)
    expected = [
        (1, long_text),
        (3, "twice"),
        (None, "alone"),
        (4, None),
        (6, "with an id"),
        (7, "one"),
        (7, "other"),
    ]
    duplicates = [
        (2, replace_random_words(long_text, 500, 0)),
        (3, "twice"),
        (5, ""),
        (None, "with an id"),
    ]
    assert collect_sorted_tuples(
        deduplicate_documents(documents(spark, duplicates + expected))
    ) == collect_sorted_tuples(documents(spark, expected))


def test_empty_input_has_no_clusters(spark):
    assert collect_dicts(find_duplicate_clusters(documents(spark, []))) == []


@pytest.mark.parametrize("block_sets", [1, 512])
def test_set_join_returns_exactly_the_similar_cross_cluster_pairs(
    spark, monkeypatch, block_sets
):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block_sets)
    rng = random.Random(0)
    sets = [
        (node, node % 7 if node % 2 else 0, rng.sample(range(22), rng.randint(14, 21)))
        for node in range(120)
    ]
    sets_df = spark.createDataFrame(sets, "node long, root long, elements array<long>")
    actual = collect_sorted_tuples(set_join.find_cross_cluster_pairs(sets_df, 0.8))
    cross_cluster_pairs = (
        (left, right)
        for left, right in itertools.combinations(sets, 2)
        if left[1] != right[1]
    )
    similar_by_pair = {
        (right[0], left[0]): is_similar(Counter(left[2]), Counter(right[2]))
        for left, right in cross_cluster_pairs
    }
    assert actual == sort_rows(
        pair for pair, similar in similar_by_pair.items() if similar
    )


def test_tiled_join_verifies_all_pairs_sharing_a_template(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_SETS", 16)
    rng = random.Random(0)
    sets = {node: rng.sample(range(22), rng.randint(16, 21)) for node in range(60)}
    pairs = list(itertools.combinations(reversed(sets), 2))
    sets_df = spark.createDataFrame(
        list(sets.items()), "node long, elements array<long>"
    )
    result_df = set_join.find_cross_cluster_pairs(
        sets_df.selectExpr("*", "node AS root"), 0.8
    )
    expected = [
        pair for pair in pairs if is_similar(*(Counter(sets[node]) for node in pair))
    ]
    assert 0 < len(expected) < len(pairs) and collect_sorted_tuples(
        result_df
    ) == sort_rows(expected)


@pytest.mark.parametrize("counts", [(0, 3), (3, 0), (1, 1), (70, 90)])
def test_intersection_sizes_match_python_sets_for_frequent_and_rare_elements(
    monkeypatch, counts
):
    monkeypatch.setattr(overlaps, "STEP_ELEMENTS", 7)
    monkeypatch.setattr(overlaps, "STEP_PAIRS", 50)
    rng = random.Random(0)

    def make_random_set() -> list[int]:
        return rng.sample(range(30), rng.randint(0, 30)) + rng.sample(
            range(30, 900), rng.randint(0, 40)
        )

    left_sets, right_sets = (
        [make_random_set() for _ in range(count)] for count in counts
    )
    actual = overlaps.intersection_sizes(
        *(pa.array(side, pa.list_(pa.int64())) for side in (left_sets, right_sets))
    )
    assert actual.tolist() == [
        [len(set(left) & set(right)) for right in right_sets] for left in left_sets
    ]


def test_connected_components_handles_long_chain_and_hub_across_tasks(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (300, 301),
        (300, 301),
        (400, 400),
    ]
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long"), links_per_task=120
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )

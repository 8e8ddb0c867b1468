"""Tests for the quality rules against pure-Python references and for the classifier on held-out rows."""

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pressgauge.llm.boosting import fit_boosted_trees
from pressgauge.llm.quality.classifier import (
    STATISTICS,
    classify_documents,
    fit_quality_classifier,
    compute_text_statistics,
)
from pressgauge.llm.quality.rules import (
    NgramRatio,
    QualityRules,
    filter_by_quality,
    fit_ngram_ratio,
    evaluate_quality_rules,
)
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    WORD_PATTERN,
    collect_dicts,
    documents,
    make_edge_case_rows,
    make_text,
    table,
    sort_rows,
)

NEUTRAL_NGRAM_RATIO = NgramRatio((0,))
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper(),
    lambda text: text[:20] * 40,
)


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_quality_metrics_match_reference(spark):
    passage = make_text(25, 1)
    texts = [
        "a a a a",
        "a b c x a b c",
        "x\n \n \nx\nx \n<#>",
        make_text(49, 2),
        make_text(50, 2),
        make_text(40_000, 3) * 3,
    ]
    texts += [
        f"{passage} {make_text(num_filler_words, 4)} {passage}"
        for num_filler_words in (49, 50)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = evaluate_quality_rules(
        documents(spark, rows), NEUTRAL_NGRAM_RATIO
    ).drop("log_ratio")
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    target_rows = [(0, "good")] * 300
    other_rows = [(1, "bad")] * 100
    ratio = fit_ngram_ratio(
        documents(spark, target_rows),
        documents(spark, target_rows + other_rows),
        buckets=200,
        caution=0,
    )
    evaluated_df = evaluate_quality_rules(
        documents(spark, [(0, "good"), (1, "bad")]), ratio
    )
    actual = dict(collect_sorted_tuples(evaluated_df.select("doc_id", "log_ratio")))
    # The corpus has 800 n-grams, or 1,000 after add-one smoothing of each bucket. The target has 600.
    assert actual == pytest.approx(
        {0: math.log(301 / (301 * 0.6 + 1)), 1: math.log(1 / (101 * 0.6 + 1))}, abs=1e-4
    )


def test_log_ratios_and_filter_decisions_match_hashed_ngram_reference(spark):
    def combine_hashes(*hashes: int) -> int:
        return reduce(
            lambda seed, value: xxhash.xxh64_intdigest(
                value.to_bytes(8, "little"), seed
            ),
            hashes,
            42,
        )

    def hash_to_buckets(text: str) -> list[int]:
        unigrams = [
            xxhash.xxh64_intdigest(word.encode(), 42)
            for word in WORD_PATTERN.findall(text)
        ]
        return [
            ngram % 2**15
            for ngram in (
                *unigrams,
                *(combine_hashes(*unigrams[n : n + 2]) for n in range(len(unigrams))),
            )
        ]

    rows = [
        (
            seed,
            (
                TEXT_CORRUPTIONS[0](make_text(80, seed))
                if seed % 5 == 0
                else make_text(80, seed)
            ),
        )
        for seed in range(100)
    ]
    target_rows = [row for row in rows if row[0] % 5 > 2]
    target_counts, corpus_counts = (
        Counter(bucket for _, text in subset for bucket in hash_to_buckets(text))
        for subset in (target_rows, rows)
    )

    def log_ratio(bucket: int) -> float:
        expected = (corpus_counts[bucket] + 1) * scale
        margin = 1.5 * math.sqrt(expected)
        return math.log(
            (
                np.clip(
                    expected,
                    target_counts[bucket] - margin,
                    target_counts[bucket] + margin,
                )
                + 1
            )
            / (expected + 1)
        )

    scale = target_counts.total() / (corpus_counts.total() + 2**15)
    corpus_df = documents(spark, rows)
    results = collect_dicts(
        evaluate_quality_rules(
            corpus_df, fit_ngram_ratio(documents(spark, target_rows), corpus_df)
        )
    )
    for row in results:
        mean = np.mean(
            [log_ratio(bucket) for bucket in hash_to_buckets(rows[row["doc_id"]][1])]
        )
        assert (row["log_ratio"], row["kept"]) == (
            pytest.approx(mean, abs=1e-4),
            mean >= -0.05,
        )
    assert {row["kept"] for row in results} == {True, False}


def test_filter_rejects_only_out_of_distribution_text_and_preserves_columns(
    spark, capsys
):
    rows = [
        (
            seed,
            (
                TEXT_CORRUPTIONS[0](make_text(200, seed))
                if seed % 5 == 0
                else make_text(200, seed)
            ),
        )
        for seed in range(200)
    ]
    corpus_df = documents(spark, rows)
    filtered_df = filter_by_quality(
        corpus_df, fit_ngram_ratio(corpus_df.filter("doc_id % 5 > 2"), corpus_df)
    )
    assert (
        collect_sorted_tuples(filtered_df)
        == collect_sorted_tuples(corpus_df.filter("doc_id % 5 > 0"))
        and filtered_df.columns == corpus_df.columns
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_empty_target_is_neutral_and_threshold_is_inclusive(spark):
    corpus_df = documents(spark, [(1, make_text(60, 0))])
    empty_df = documents(spark, [])
    assert (
        filter_by_quality(
            corpus_df,
            fit_ngram_ratio(empty_df, corpus_df),
            QualityRules(min_log_ratio=0),
        ).count()
        == 1
    )
    assert (
        collect_dicts(
            evaluate_quality_rules(empty_df, fit_ngram_ratio(empty_df, empty_df))
        )
        == []
    )


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    matrix = np.random.default_rng(0).normal(size=(4000, 4)).astype(np.float32)
    labels = ((matrix[:, 0] > 0.3) ^ (matrix[:, 1] > -0.2)).astype(float)
    model = fit_boosted_trees(
        matrix[:3000], labels[:3000], rounds=20, depth=3, rate=0.3
    )
    assert np.mean((model.log_odds(matrix[3000:]) > 0) == labels[3000:]) > 0.98

    def traverse(tree, row, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    expected = [
        model.prior + sum(traverse(tree, row) for tree in range(20))
        for row in matrix[:50]
    ]
    np.testing.assert_allclose(model.log_odds(matrix[:50]), expected)


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["", "go go GO!\n12"]))[1].tolist(),
        )
    )
    expected = {
        "words": 4,
        "bytes_per_word": 3,
        "words_per_line": 2,
        "distinct_words": 0.75,
        "commonest_word": 0.5,
    }
    expected |= {
        "stutters": 0.25,
        "shouted_words": 0.25,
        "letterless_words": 0.25,
        "digits": 1 / 6,
        "symbols": 0,
    }
    expected |= {
        "distinct_lines": 1,
        "distinct_pairs": 1,
        "commonest_pair": 0.25,
        "short_words": 1,
        "long_words": 0,
    }
    expected |= {"capitals": 1 / 6, "stops": 0, "commas": 0, "exclamations": 1 / 12}
    assert actual == pytest.approx(expected)


def test_text_statistics_handle_long_repetitive_text():
    actual = dict(
        zip(
            STATISTICS,
            compute_text_statistics(
                pa.array(["\n".join([f"{'x' * 20}, #yes."] * 50_000)])
            )[0].tolist(),
        )
    )
    expected = {
        "words": 100_000,
        "distinct_lines": 2e-5,
        "distinct_pairs": 3e-5,
        "commonest_pair": 0.5,
    }
    expected |= {
        "long_words": 0.5,
        "short_words": 0,
        **dict.fromkeys(("stops", "commas", "symbols"), 1 / 28),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, rel=1e-5
    )


def test_tree_splits_match_exhaustive_search_over_all_rows():
    rng = np.random.default_rng(0)
    matrix = rng.integers(6, size=(30_000, 3))
    labels = (rng.random(len(matrix)) < 0.3 + 0.01 * matrix[:, 1]).astype(float)
    model = fit_boosted_trees(matrix, labels, rounds=1, depth=2, rate=1)
    base_rate = 1 / (1 + math.exp(-model.prior))

    def find_best_split(mask: np.ndarray) -> tuple[int, float]:
        def score_split(feature: int, threshold: float) -> float:
            sides = (
                labels[mask & ((matrix[:, feature] > threshold) == is_right)]
                for is_right in (False, True)
            )
            return sum(
                (side - base_rate).sum() ** 2
                / (len(side) * base_rate * (1 - base_rate) + 1)
                for side in sides
            )

        return max(
            ((feature, value + 0.5) for feature in range(3) for value in range(5)),
            key=lambda split: score_split(*split),
        )

    root_split = find_best_split(np.ones(len(matrix), bool))
    right_mask = matrix[:, root_split[0]] > root_split[1]
    assert list(zip(model.features[0], model.thresholds[0])) == [
        root_split,
        find_best_split(~right_mask),
        find_best_split(right_mask),
    ]


def test_classifier_is_accurate_on_held_out_texts_and_scores_edge_case_rows(spark):
    texts = [make_text(30 + seed % 90, seed) for seed in range(400)]
    rows = [
        (seed, text if seed % 2 else TEXT_CORRUPTIONS[seed % 3](text))
        for seed, text in enumerate(texts)
    ]
    invalid_labels = [(None, 1), (301, None), (303, 7), (305, 0), (305, 1), (9999, 0)]
    labels_df = table(
        spark,
        [(seed, seed % 2) for seed in range(300)] + invalid_labels,
        doc_id=pa.int64(),
        quality=pa.int64(),
    )
    corpus_df = documents(spark, rows + make_edge_case_rows())
    model = fit_quality_classifier(corpus_df, labels_df, max_examples=200)
    predictions = collect_dicts(classify_documents(corpus_df, model))
    predictions_by_id = {row["doc_id"]: row for row in predictions}
    assert (
        np.mean(
            [
                predictions_by_id[seed]["predicted"] == seed % 2
                for seed in range(300, 400)
            ]
        )
        >= 0.98
    )
    assert len(predictions) == corpus_df.count() and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert predictions_by_id[1000]["score"] == predictions_by_id[1001]["score"]
    np.testing.assert_array_equal(
        fit_quality_classifier(corpus_df.repartition(3), labels_df, 200).leaves,
        model.leaves,
    )


def test_classifier_without_labels_scores_one_half(spark):
    model = fit_quality_classifier(
        documents(spark, []), table(spark, [], doc_id=pa.int64(), quality=pa.int64())
    )
    assert collect_sorted_tuples(
        classify_documents(documents(spark, [(1, "text")]), model)
    ) == [(1, 0.5, 1)]
    assert collect_dicts(classify_documents(documents(spark, []), model)) == []

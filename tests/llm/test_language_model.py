"""Tests for the language model: token counts, gradients, probability normalization and held-out performance."""

import math
import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pressgauge.llm.language_model import training
from pressgauge.llm.language_model.bilinear import NOISE_SAMPLES, Batch, LogBilinear
from pressgauge.llm.language_model.levels import weighted_exp2_sum
from pressgauge.llm.language_model.scoring import score_documents
from pressgauge.llm.language_model.training import TrainingConfig, fit_language_model
from pressgauge.llm.language_model.vocabulary import tokenize_texts
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    WORD_PATTERN,
    collect_dicts,
    documents,
    make_edge_case_rows,
    make_text,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: str | None) -> list[str]:
    return [*WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_MAP)), ""]


def make_predictable_text(seed: int) -> str:
    """Generate four-word groups in which the first word determines the next two."""
    rng = random.Random(seed)
    return " ".join(
        f"A{n} b{n} c{n} {make_text(1, rng.random())}"
        for n in rng.choices(range(8), k=40)
    )


TRAINING_ROWS = [
    *((seed, make_predictable_text(seed)) for seed in range(300)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS), TrainingConfig(max_common=100)
    )


def test_base_scores_match_unigram_reference_including_rare_tokens(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.vocabulary.total, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )
    assert len(model.vocabulary.lexicon.tokens) <= 101 < len(counts)

    rows = [*TRAINING_ROWS[-20:], (5000, make_text(100_000, 1)), (5001, "É é unseen")]
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows)
    ]
    actual = collect_sorted_tuples(score_documents(documents(spark, rows), model))
    assert [row[:4] for row in actual] == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_held_out_score_beats_unigram_baseline_and_reversed_text(spark, model):
    text = make_predictable_text(999)
    docs_df = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = collect_sorted_tuples(score_documents(docs_df, model))
    assert (
        original_row[4] > 0.8 * original_row[3]
        and original_row[4] > 0.7 * reversed_row[4]
    )


def test_probabilities_of_seen_and_unseen_tokens_sum_to_one(model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    lexicon = model.vocabulary.lexicon
    word_ids = np.append(
        lexicon.of(pa.array(list(counts))),
        np.arange(len(lexicon.tokens), len(lexicon.mass)),
    )
    smoothed_counts = (
        np.pad(list(counts.values()), (0, len(word_ids) - len(counts))) + 1
    )
    word_probs = np.exp(
        model.network.log_probabilities(
            np.tile([3, 1, 0], (len(word_ids), 1)), word_ids
        )
    )
    assert (
        word_probs * smoothed_counts / lexicon.mass[word_ids]
    ).sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_per_token_softmax_reference(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    lexicon = model.vocabulary.lexicon
    weights = model.network.weights.astype(float)

    def reference_score(text: str | None) -> float:
        context, total = [0, 0, 0], 0.0
        for token, word_id in zip(tokens(text), lexicon.of(pa.array(tokens(text)))):
            node = word_id
            predicted = np.append((weights[context].ravel() @ weights[-48:])[:-1], 1)
            for level in model.network.levels:
                unnormalized_probs = (
                    np.exp(weights[level.first_row :][: len(level.mass)] @ predicted)
                    * level.mass
                )
                total += math.log10(
                    unnormalized_probs[node]
                    / unnormalized_probs[level.parents == level.parents[node]].sum()
                )
                node = level.parents[node]
            total += math.log10((counts[token] + 1) / lexicon.mass[word_id])
            context = [word_id, *context[:2]]
        return total

    rows = [
        (1, make_predictable_text(777)),
        (2, None),
        (3, f"unseen {make_text(50, 3)} É"),
    ]
    actual = [
        row[4]
        for row in collect_sorted_tuples(score_documents(documents(spark, rows), model))
    ]
    assert actual == pytest.approx(
        [reference_score(text) for _, text in rows], rel=1e-5
    )


def test_common_words_learn_distinct_context_and_target_embeddings(spark):
    # These synthetic words share a suffix and are outside the small warm-up vocabulary.
    # Pairs appear in random order, so only the immediately preceding word predicts the second word of a pair.
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(["oneing reding", "twoing bluing"], k=40)))
        for doc_id in range(3000)
    ]
    fitted_model = fit_language_model(
        documents(spark, rows), TrainingConfig(warm_up_words=1, warm_up_tokens=5_000)
    )
    texts = [
        f"{pair} " * 20
        for pair in ("oneing reding", "oneing bluing", "twoing bluing", "twoing reding")
    ]
    scores = [
        row[4]
        for row in collect_sorted_tuples(
            score_documents(documents(spark, list(enumerate(texts))), fitted_model)
        )
    ]
    assert scores[0] > scores[1] + 20 and scores[2] > scores[3] + 20


def test_model_is_independent_of_input_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "REPLICA_TOKENS", 15_000)
    weights, scores = [], []
    for num_files in (1, 3, 8):
        documents(spark, TRAINING_ROWS).repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}"
        )
        corpus_df = spark.read.parquet(f"{tmp_path}/{num_files}")
        fitted_model = fit_language_model(corpus_df)
        weights.append(fitted_model.network.weights.tobytes())
        scores.append(
            [
                row[4]
                for row in collect_sorted_tuples(
                    score_documents(corpus_df, fitted_model)
                )
            ]
        )
    assert len(set(weights)) == 1
    np.testing.assert_allclose(scores[1:], [scores[0]] * 2, rtol=1e-6)


def test_gradient_matches_finite_differences_of_contrastive_loss():
    rng = np.random.default_rng(0)
    network = LogBilinear.initial(np.arange(9, 0, -1), context=2, width=3, seed=0)
    weights = rng.normal(size=network.weights.shape)
    shared_indices = rng.integers(9, len(weights) - 6, size=(2, 2 + 3 * NOISE_SAMPLES))
    batch = Batch(
        rng.integers(9, size=(2, 4, 2)),
        rng.integers(9, 18, (2, 4)),
        shared_indices,
        rng.random((2, 4)) < 0.7,
    )

    def compute_loss(weights):
        total = 0.0
        for group, position in zip(*np.nonzero(batch.present)):
            predicted = np.append(
                (weights[batch.contexts[group, position]].ravel() @ weights[-6:])[:-1],
                1,
            )
            logits = weights[
                [batch.words[group, position], *shared_indices[group]]
            ] @ predicted - np.log(NOISE_SAMPLES)
            total += (
                np.logaddexp(0, -logits[:3]).sum() + np.logaddexp(0, logits[3:]).sum()
            )
        return total

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    analytic_gradient = np.zeros_like(weights)
    np.add.at(analytic_gradient, *replace(network, weights=weights).gradient(batch))
    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(analytic_gradient.ravel(), numerical_gradient, atol=1e-6)


def test_tokenization_matches_regex_reference_for_whitespace_variants():
    texts = ["", " ", "\t\n", "A", " a  B\r\n", "a\x0b\x0cb ", "É\u00a0é\x1c\x00", ""]
    actual, lengths = tokenize_texts(pa.array(texts))
    assert actual.to_pylist() == [token for text in texts for token in tokens(text)]
    assert lengths.tolist() == [len(tokens(text)) for text in texts]


def test_exp2_approximation_is_within_relative_tolerance():
    exponents = np.linspace(-120, 120, 1_000_001, dtype=np.float32)
    actual = weighted_exp2_sum(np.ones(1, np.float32), exponents[None].copy())
    np.testing.assert_allclose(actual, np.exp2(exponents.astype(float)), rtol=4e-6)


def test_probabilities_sum_to_one_with_large_vocabulary_and_extreme_weights():
    rng, vocab_size = np.random.default_rng(0), 20_000
    network = LogBilinear.initial(
        10**9 // np.arange(1, vocab_size + 1) ** 2, context=3, width=16, seed=0
    )
    for stddev in (0.3, 30):
        randomized_network = replace(
            network, weights=np.float32(rng.normal(0, stddev, network.weights.shape))
        )
        log_probs = randomized_network.log_probabilities(
            np.tile([7, 0, 300], (vocab_size, 1)), rng.permutation(vocab_size)
        )
        assert np.isfinite(log_probs).all() and np.exp(
            log_probs
        ).sum() == pytest.approx(1, abs=2e-5)


def test_model_fitted_on_empty_corpus_gives_uniform_probabilities(spark):
    untrained_model = fit_language_model(documents(spark, []))
    result_df = score_documents(documents(spark, [(1, "a b")]), untrained_model)
    assert collect_sorted_tuples(result_df) == [
        (1, 3, 0, 0, pytest.approx(math.log10(1 / 8)))
    ]
    assert collect_dicts(score_documents(documents(spark, []), untrained_model)) == []

"""Tests for latent-space leak detection, including recall against a brute-force search of all document-item pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pressgauge.llm.batches import map_texts
from pressgauge.llm.decontamination import latent, search
from pressgauge.llm.decontamination.evidence import LeakCriteria, BenchmarkItem
from pressgauge.llm.decontamination.latent import (
    fit_latent_space,
    normalized_tfidf_weights,
)
from pressgauge.llm.decontamination.passages import BUCKETS, hash_terms
from pressgauge.llm.decontamination.search import (
    RetrievalConfig,
    decontaminate_documents,
    find_leaks,
)
from pressgauge.models.arrays import to_column
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    collect_dicts,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_text,
    table,
)

BENCHMARK_ITEMS = [make_text(15 + seed % 70, 10_000 + seed) for seed in range(300)]


def make_benchmark_df(spark, rows):
    return table(
        spark,
        [(*row, None) for row in rows],
        item_id=pa.int64(),
        text=pa.string(),
        answer=pa.string(),
    )


def surround_with_text(passage: str, seed: int, words: int = 60) -> str:
    return (
        f"{make_text(words + seed % 16, seed)} {passage} {make_text(40, -seed - 5000)}"
    )


def reference_lcs(left, right) -> int:
    lengths = [0] * (len(right) + 1)
    for left_token in left:
        prev_lengths = lengths[:]
        for i, right_token in enumerate(right):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_token == right_token
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


def test_overlap_matches_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(200):
        item, span = (rng.choices(range(6), k=rng.randint(1, 80)) for _ in range(2))
        assert BenchmarkItem(item, [], LeakCriteria()).overlap(span) == reference_lcs(
            item, span
        ) / len(item)


def test_distributed_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    topics = rng.integers(4, size=(420, 1))
    passages = np.sort(10 * topics + rng.integers(10, size=(420, 32)), axis=1).astype(
        np.int32
    )
    idf = rng.uniform(1, 2, BUCKETS + 1).astype(np.float32)
    corpus_df = spark.createDataFrame(pa.table({"buckets": to_column(passages[:400])}))
    space = fit_latent_space(corpus_df, passages[400:], idf, rank=4, seed=0)

    matrix = np.array(
        [
            np.bincount(*pair, minlength=40)
            for pair in zip(passages, normalized_tfidf_weights(passages, idf))
        ]
    )
    np.testing.assert_allclose(np.linalg.norm(matrix, axis=1), 1, rtol=1e-5)
    expected_vectors = np.linalg.svd(
        np.vstack([matrix[:400] / 400**0.5, matrix[400:] / 20**0.5])
    ).Vh[:4]
    np.testing.assert_allclose(
        np.abs(expected_vectors @ space.axes[space.rows[:40]]), np.eye(4), atol=0.01
    )


def test_gram_matrix_and_passage_products_give_same_latent_space(spark, monkeypatch):
    rng = np.random.default_rng(0)
    passages = np.sort(
        np.minimum(rng.zipf(1.2, size=(420, 32)), BUCKETS), axis=1
    ).astype(np.int32)
    idf = np.append(np.linspace(1, 2, BUCKETS), 0).astype(np.float32)
    corpus_df = spark.createDataFrame(
        pa.table({"buckets": to_column(passages[:400])})
    ).repartition(2)
    expected = fit_latent_space(corpus_df, passages[400:], idf, rank=4, seed=0)
    monkeypatch.setattr(latent, "MIN_PAIRED_PASSAGES", 0)
    monkeypatch.setattr(latent, "PAIRING_TASK_PASSAGES", 200)
    actual = fit_latent_space(corpus_df, passages[400:], idf, rank=4, seed=0)
    np.testing.assert_allclose(np.abs(actual.axes), np.abs(expected.axes), atol=1e-4)


@pytest.mark.parametrize("operator", [find_leaks, decontaminate_documents])
def test_latent_space_is_fitted_on_all_passages_of_large_corpus(
    spark, monkeypatch, operator
):
    captured = []
    original_term_pairs = latent._term_pairs
    monkeypatch.setattr(
        latent,
        "_term_pairs",
        lambda *args: captured.append(original_term_pairs(*args)) or captured[0],
    )
    words_expr = "transform(sequence(1, 16 * 51), place -> concat('w', pmod(hash(id, place), 500)))"
    corpus_df = spark.range(3_000).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    operator(corpus_df, make_benchmark_df(spark, [(0, BENCHMARK_ITEMS[0])]))

    row_blocks = {
        start_row: np.frombuffer(block, np.float32)
        for start_row, block in captured[0].collect()
    }
    num_terms = len(row_blocks[0]) // latent.SLAB_ROWS
    # Each passage vector has unit norm, so the trace of Aᵀ A equals the passage count.
    trace = 2 * sum(
        np.trace(block.reshape(-1, num_terms - start_row), dtype=float)
        for start_row, block in row_blocks.items()
    )
    assert round(trace) == 3_000 * 50


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    paraphrases = [
        replace_random_words(item, len(item.split()) * (seed % 3) // 8, seed)
        for seed, item in enumerate(BENCHMARK_ITEMS[:240])
    ]
    texts = [
        surround_with_text(passage, seed)
        for seed, passage in enumerate([*paraphrases, *[""] * 100])
    ]
    result_df = find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS))),
    )
    actual_pairs = {
        (row["doc_id"], leak["item_id"])
        for row in collect_dicts(result_df)
        for leak in row["leaks"]
    }

    items = [
        BenchmarkItem(item.split(), [], LeakCriteria()) for item in BENCHMARK_ITEMS
    ]
    tokenized_texts = map(str.split, texts)
    expected_pairs = {
        (doc_id, item_id)
        for doc_id, words in enumerate(tokenized_texts)
        for item_id, item in enumerate(items)
        if item.leak(words)
    }
    assert (
        len(expected_pairs) >= 240
        and actual_pairs <= expected_pairs
        and len(actual_pairs) >= 0.99 * len(expected_pairs)
    )


QUESTION = make_text(30, 9_000)
ANSWER = "forty two"
UNSPACED_TEXT = "如果一列火车每小时行驶八十公里，三小时后它走了多远？"
CASES = {
    1: (
        surround_with_text(
            "“" + BENCHMARK_ITEMS[20].upper().replace(" ", " —\n") + "!”", 1
        ),
        [(20, "paraphrase"), (21, "paraphrase")],
    ),
    2: (
        surround_with_text(" ".join(BENCHMARK_ITEMS[60].split()[20:45]), 2),
        [(60, "quote")],
    ),
    3: (
        surround_with_text(f"{replace_random_words(QUESTION, 12, 0)} {ANSWER}", 3),
        [(None, "answer")],
    ),
    4: (surround_with_text(f"{replace_random_words(QUESTION, 12, 0)} seven", 4), []),
    5: (surround_with_text(BENCHMARK_ITEMS[0], 5, words=100_000), [(0, "paraphrase")]),
    6: (surround_with_text("CAPITAL of Burkina-Faso", 6), [(10, "copy"), (11, "copy")]),
    7: (surround_with_text("the capital of Burkina and Faso, said twice", 7), []),
    8: (f"今天的练习如下。{UNSPACED_TEXT}请把答案写在纸上。", [(12, "paraphrase")]),
    -7: ("said twice", [(9, "copy")]),
}
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in CASES.items()),
    (1, CASES[1][0]),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def odd_items(spark):
    rows = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (20, BENCHMARK_ITEMS[20]),
        (21, BENCHMARK_ITEMS[20]),
        (60, BENCHMARK_ITEMS[60]),
        (None, QUESTION, ANSWER),
    ]
    short_rows = [
        (9, "said twice"),
        (10, "Capital of Burkina Faso?"),
        (11, "capital of", "burkina faso"),
        (12, UNSPACED_TEXT),
    ]
    return make_benchmark_df(spark, [*rows, (7, None), (8, ""), *short_rows])


def test_detects_each_evidence_type_with_edge_case_rows_and_multiple_blocks(
    spark, odd_items
):
    results = collect_dicts(
        find_leaks(documents(spark, ROWS), odd_items, RetrievalConfig(block_bytes=700))
    )
    assert len(results) == len(ROWS)
    for row in results:
        assert [
            (leak["item_id"], leak["evidence"]) for leak in row["leaks"]
        ] == CASES.get(row["doc_id"], ("", []))[1]


def test_decontamination_drops_only_contaminated_rows_for_duplicate_ids(
    spark, odd_items
):
    corpus_df = documents(
        spark, [(None, CASES[2][0]), (None, "clean"), (2, CASES[2][0]), (2, "clean")]
    )
    assert collect_sorted_tuples(
        decontaminate_documents(corpus_df, odd_items)
    ) == collect_sorted_tuples(corpus_df.filter("text = 'clean'"))


def test_searches_large_benchmark_in_single_pass(spark, monkeypatch):
    passes = []
    items = [make_text(15 + seed % 70, 20_000 + seed) for seed in range(3_000)]
    monkeypatch.setattr(
        search, "map_texts", lambda *args: passes.append(1) or map_texts(*args)
    )
    rows = [
        (
            n,
            surround_with_text(
                replace_random_words(items[n], len(items[n].split()) // 4, n), n
            ),
        )
        for n in range(0, 3_000, 10)
    ]
    results = collect_dicts(
        find_leaks(
            documents(spark, rows), make_benchmark_df(spark, list(enumerate(items)))
        )
    )
    assert sum(map(len, items)) > 900_000 and len(passes) == 1
    assert (
        np.mean(
            [
                [leak["item_id"] for leak in row["leaks"]] == [row["doc_id"]]
                for row in results
            ]
        )
        >= 0.98
    )


def test_handles_benchmark_with_only_short_items_and_logs_blank_items(spark, caplog):
    corpus_df = documents(
        spark, [(1, "so: one, two, three"), (2, "one two"), (3, "three")]
    )
    result_df = find_leaks(
        corpus_df.coalesce(1),
        make_benchmark_df(spark, [(5, "One two three"), (6, "?")]),
    )
    assert [
        (doc_id, len(leaks)) for doc_id, leaks in collect_sorted_tuples(result_df)
    ] == [(1, 1), (2, 0), (3, 0)]
    assert "nothing can match them: [6]" in caplog.text


def test_handles_empty_corpus_or_benchmark(spark, odd_items):
    assert collect_dicts(find_leaks(documents(spark, []), odd_items)) == []
    assert collect_sorted_tuples(
        find_leaks(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark_df(spark, [])
        )
    ) == [(1, [])]


def test_hash_terms_ignores_case_and_punctuation():
    terms, counts = hash_terms(pa.array(["«Élan», dit-il…", "", "élan dit il"]))
    assert counts.tolist() == [3, 0, 3] and terms[:3].tolist() == terms[3:].tolist()

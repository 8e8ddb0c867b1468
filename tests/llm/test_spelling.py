"""Tests for spelling variant grouping against brute-force edit enumeration. All misspellings are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pressgauge.llm.spelling.bit_index import PositionIndex
from pressgauge.llm.spelling.neighbours import GROUP_KEY, _build_candidate_groups
from pressgauge.llm.spelling.variants import (
    SpellingConfig,
    group_variants,
    extract_word_occurrences,
)
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import documents, table, sort_rows


def generate_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = (
        (word[:i], word[i + num_deleted :])
        for i in range(len(word) + 1)
        for num_deleted in (0, 1)
    )
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ("", *alphabet)
    } - {word}


def reference_spelling_variants(counts: Counter, min_letters: int = 5) -> list[tuple]:
    vocab = {
        word: n for word, n in counts.items() if len(word) >= min_letters and n >= 3
    }
    alphabet = set("".join(vocab))
    neighbours = {
        word: [edit for edit in generate_edits(word, alphabet) if edit in vocab]
        for word in vocab
    }
    top_neighbours = {
        word: min(candidates, key=lambda w: (-vocab[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if vocab[neighbour] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(parents.get(w)),
        )
        for w, n in vocab.items()
    )


def occurrences(spark, counts: Counter):
    words_df = table(spark, [(word,) for word in counts.elements()], word=pa.string())
    return words_df.withColumns(
        dict.fromkeys(("n", "form", "root", "length", "start"), lit("other"))
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 4), st.randoms(use_true_random=True), st.booleans())
def test_index_finds_exactly_the_neighbours_within_each_group(length, rng, at_end):
    all_words = [
        "".join(letters)
        for size in (length, length + 1)
        for letters in itertools.product("aé😀", repeat=size)
    ]
    groups = [rng.sample(all_words, rng.randint(1, len(all_words))) for _ in range(3)]
    words = [word for group in groups for word in group]
    sizes = np.array([len(group) for group in groups])
    counts, first_indices = PositionIndex(pa.array(words), length).near_words(
        sizes, np.full(len(words), at_end)
    )

    def find_neighbours(group: list[str], word: str) -> list[str]:
        edits = {
            edit
            for edit in generate_edits(word, set("aé😀"))
            if min(len(word), len(edit)) == length
        }
        return [
            candidate
            for candidate in group
            if candidate in edits and (at_end or word[:length] != candidate[:length])
        ]

    expected = [find_neighbours(group, word) for group in groups for word in group]
    assert counts.tolist() == [len(neighbours) for neighbours in expected]
    assert [words[i] for i in first_indices[counts > 0]] == [
        neighbours[0] for neighbours in expected if neighbours
    ]


def test_long_word_lookup_stops_early_when_no_candidates_remain():
    class ReadCountingBitsets(np.ndarray):
        reads = 0

        def take(self, indices):
            ReadCountingBitsets.reads += 1
            return np.asarray(self).take(indices)

    index = PositionIndex(
        pa.array([prefix + "x" * 100_000 for prefix in ("abc", "def")]), 100_003
    )
    index.bitsets = index.bitsets.view(ReadCountingBitsets)
    counts, _ = index.near_words(np.array([2]), np.full(2, True))
    assert counts.tolist() == [0, 0] and ReadCountingBitsets.reads < 20


@pytest.mark.parametrize(
    "index_words", [4096, 10], ids=["whole lengths", "split groups"]
)
def test_variants_match_brute_force_reference(spark, index_words):
    rng = random.Random(0)
    base_words = [
        "".join(rng.choices("abé～😀", (9, 9, 2, 1, 1), k=rng.randint(1, 8)))
        for _ in range(900)
    ]
    words = [
        *base_words,
        *(f"sharedprefix{word}" for word in base_words[:300]),
        *(f"{word}sharedending" for word in base_words[:300]),
    ]
    counts = Counter(
        {word: rng.choice((2, 3, 3, 5, 6, 6, 12, 24, 50)) for word in words}
    )
    result_df = group_variants(
        occurrences(spark, counts), SpellingConfig(min_letters=1), index_words
    )
    assert collect_sorted_tuples(result_df) == reference_spelling_variants(
        counts, min_letters=1
    )


def test_variants_handle_ties_chains_and_edge_case_words(spark):
    long_word = "x" * 20_000
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 99,
        "colon": 6,
        "colony": 3,
        "dolor": 7,
        "molor": 2,
    }
    counts |= {
        "tiger": 3,
        "liger": 6,
        "timer": 6,
        long_word: 6,
        f"{long_word[:9]}y{long_word[9:]}": 3,
        None: 5,
        "": 5,
    }
    assert collect_sorted_tuples(
        group_variants(occurrences(spark, Counter(counts)))
    ) == [
        ("colon", "color", "colour", 6, 2, 12),
        ("colony", "colon", "colour", 3, 1, 6),
        ("color", "colour", "colour", 12, 3, 24),
        ("colour", None, "colour", 24, 1, None),
        ("dolor", None, "dolor", 7, 1, None),
        ("liger", None, "liger", 6, 1, None),
        ("tiger", "liger", "liger", 3, 2, 6),
        ("timer", None, "timer", 6, 1, None),
        (long_word, None, long_word, 6, 1, None),
        (f"{long_word[:9]}y{long_word[9:]}", long_word, long_word, 3, 1, 6),
    ]


def test_longest_possible_chain_resolves_to_its_root(spark):
    counts = Counter({"chain" + "x" * step: 3 * 2**step for step in range(12)})
    assert collect_sorted_tuples(
        group_variants(occurrences(spark, counts)).select("root").distinct()
    ) == [("chain" + "x" * 11,)]


def test_shared_prefix_does_not_create_oversized_groups(spark):
    vocab_df = spark.range(1000, 4000).selectExpr(
        "concat('averylongsharedprefix', id) AS word", "3L AS n"
    )
    assert (
        _build_candidate_groups(vocab_df, 100)
        .groupBy(*GROUP_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE Ab3c×d-ŒUF"),
        (2, None),
        (3, ""),
        (None, "Hi"),
        (4, "x" * 70_000),
        (5, "a"),
        (5, "a"),
    ]
    expected = [
        (1, "École"),
        (1, "ab"),
        (1, "c×d"),
        (1, "uf"),
        (None, "hi"),
        (4, "x" * 70_000),
        (5, "a"),
        (5, "a"),
    ]
    assert collect_sorted_tuples(
        extract_word_occurrences(documents(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_has_no_words(spark):
    assert (
        collect_sorted_tuples(
            group_variants(extract_word_occurrences(documents(spark, [])))
        )
        == []
    )


def test_config_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)

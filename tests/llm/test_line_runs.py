"""Tests for suffix array construction and repeated line run removal against brute-force references."""

import os
import random
from collections import Counter

import pytest

from pressgauge.llm.dedup import earlier_runs
from pressgauge.llm.dedup.line_runs import remove_repeated_runs
from pressgauge.llm.dedup.suffix_array import build_suffix_array
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    collect_dicts,
    documents,
    make_edge_case_rows,
    make_text,
    sort_rows,
)


def reference_line_run_removal(
    texts: list[str], min_words: int, min_copies: int
) -> list[str]:
    seen = set()
    cleaned_texts = []
    doc_lines = [text.split("\n") for text in texts]
    counts = Counter(
        tuple(lines[start:end])
        for lines in doc_lines
        for end in range(len(lines) + 1)
        for start in range(end)
    )
    for lines in doc_lines:
        duplicate_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(" ".join(run).split()) >= min_words or counts[run] >= min_copies
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        cleaned_texts.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return cleaned_texts


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    base = rng.choices(range(-2, 2), k=27)
    sequences = [base, base, base[3:] + [5], [7] * 21, [1], base[:16]]
    sequences += [rng.choices(range(2), k=length) for length in range(1, 15)]
    result_df = build_suffix_array(
        spark.createDataFrame(
            list(enumerate(sequences)), "sequence long, symbols array<long>"
        )
    )
    suffixes = sorted(
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (
            seq_id,
            offset,
            rank,
            len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, seq_id, offset) in enumerate(suffixes)
    )


@pytest.mark.parametrize("min_copies", [100, 10**9])
def test_removal_matches_reference_across_scan_partitions(
    spark, monkeypatch, min_copies
):
    monkeypatch.setattr(earlier_runs, "PART", 12)
    rng = random.Random(0)
    lines = [
        make_text(num_words, seed)
        for seed, num_words in enumerate([1, 1, 1, 2, 3, 5, 12])
    ]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(1, 14)))
        for n in range(80)
    ]
    texts += [texts[3]] * 30 + ["\n".join([lines[0]] * 14)]
    result_df = remove_repeated_runs(
        documents(spark, list(enumerate(texts))), min_words=10, min_copies=min_copies
    )
    assert collect_sorted_tuples(result_df.drop("removed")) == sort_rows(
        enumerate(reference_line_run_removal(texts, 10, min_copies))
    )


def test_removes_short_boilerplate_and_keeps_coincidental_repeats(spark):
    # Each case is (synthetic footer, number of occurrences, whether later occurrences are removed).
    footers = [
        (make_text(9, 1), 2, True),
        ("Read on\nShare this", 2, True),
        ("Advert", 5, True),
        ("So it is.", 4, False),
    ]
    rows = [(-1, "One document")] * 5
    expected = [(-1, "One document")] * 5
    for footer, num_copies, is_removed in [*footers, ("One document", 1, False)]:
        for copy_index in range(num_copies):
            doc_id = len(rows)
            rows.append((doc_id, f"own {doc_id}\n{footer}"))
            expected.append(
                (doc_id, f"own {doc_id}") if copy_index and is_removed else rows[-1]
            )
    assert collect_sorted_tuples(
        remove_repeated_runs(documents(spark, rows)).drop("removed")
    ) == sort_rows(expected)


def test_handles_edge_case_rows_blank_lines_and_long_text(spark):
    first_line = make_text(30, 1)
    second_line = make_text(20, 2)
    short_text = make_text(49, 3)
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    unchanged = [
        *make_edge_case_rows(),
        *[(1, f"{first_line}\n{second_line}")] * 2,
        (4, short_text),
    ]
    changed = [
        (2, f"title\n\n {first_line}\r\n\n{second_line}\n\nend"),
        (3, f"{long_text}\n{first_line}\n{second_line}"),
    ]
    expected = [
        (2, "title\n\n\nend", [{"start": 2, "end": 5}]),
        (3, long_text, [{"start": 30_000, "end": 30_002}]),
    ]
    changed = [*changed, (5, short_text)]
    expected = [*expected, (5, "", [{"start": 0, "end": 1}])]
    result_df = remove_repeated_runs(documents(spark, unchanged + changed))
    assert collect_sorted_tuples(result_df) == sort_rows(
        [*((*row, []) for row in unchanged), *expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_runs(documents(spark, []))) == []

"""Tests that BPE encoding matches tiktoken and that encoding and decoding round-trip exactly."""

import base64
import hashlib
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pressgauge.llm.bpe.codec import decode_ids, encode_texts
from pressgauge.llm.bpe.ranks import Ranks
from pressgauge.llm.bpe.replay import encode_words
from pressgauge.llm.bpe.splitting import SPLIT_PATTERN, split_texts
from pressgauge.llm.queries import RANKS_FILE, encode_and_decode
from tests.compare import collect_sorted_tuples
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    make_text,
    table,
    sort_rows,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "it's  I'LL   \n\n x \t",
    "<|endoftext|>",
    "a\x1c\x1c b\x85\x85c",
    "1234567 ½ ٣",
    "=" * 999,
    "日本語のテキスト",
]
# Letters and a digit that are newer than tiktoken's Unicode tables.
EDGE_CASE_TEXTS += ["a\U000323b0's \u088f'll", "1\U00011de0't"]


@cache
def vocabulary(name: str = RANKS_FILE) -> tuple[Ranks, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Ranks.read(path), tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25).flatmap(
        st.permutations
    ),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=8),
)
def test_encode_words_matches_tiktoken_for_any_rank_order(merged_tokens, words):
    token_ranks = BYTE_VOCABULARY | {
        token.encode(): rank for rank, token in enumerate(merged_tokens, 300)
    }
    reference_encoding = tiktoken.Encoding(
        "made up", pat_str=".+", mergeable_ranks=token_ranks, special_tokens={}
    )
    actual = encode_words(pa.array(words, pa.binary()), Ranks.of(token_ranks))
    assert actual.to_pylist() == [
        reference_encoding.encode_ordinary(word) for word in words
    ]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    reference_encoding = tiktoken.Encoding(
        "made up", pat_str=kind, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    (actual,) = split_texts(pa.array([all_chars]), kind)
    assert not set(actual) ^ set(
        bytes(reference_encoding.encode_ordinary(all_chars)).decode()
    )


def test_newly_available_lower_rank_merge_takes_priority():
    ranks = Ranks.of(BYTE_VOCABULARY | {b"aba": 256, b"ab": 257, b"aa": 258})
    assert encode_words(pa.array([b"abab", b"aaaaa", b""]), ranks).to_pylist() == [
        [256, 98],
        [258, 258, 97],
        [],
    ]


@pytest.mark.parametrize(
    ("name", "replay_bytes"),
    [(RANKS_FILE, 1 << 24), ("byte_bpe_multi_50k.tiktoken", 1)],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name, replay_bytes):
    ranks, reference_encoding = vocabulary(name)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, make_text(200_000, 0)),
        *make_edge_case_rows(),
    ]
    result_df = decode_ids(
        encode_texts(documents(spark, rows), ranks, replay_bytes=replay_bytes), ranks
    )
    expected = (
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_decode_preserves_other_columns_and_returns_null_for_unknown_ids(spark):
    cases = [
        ([97, 300], b"abc"),
        ([0xC3], b"\xc3"),
        ([], b""),
        (None, None),
        ([97, None], None),
    ]
    cases += [([97, unknown_id], None) for unknown_id in (-1, 299, 301, 2**40)]
    input_df = table(
        spark,
        [(ids, b"old") for ids, _ in cases],
        ids=pa.list_(pa.int64()),
        decoded=pa.binary(),
    )
    actual = decode_ids(
        input_df.drop("a.b"), Ranks.of(BYTE_VOCABULARY | {b"bc": 300})
    ).toArrow()
    assert (
        actual["decoded"].to_pylist() == [decoded for _, decoded in cases]
        and "rank" in actual.column_names
    )


def test_empty_input_returns_no_rows(spark):
    ranks = Ranks.of(BYTE_VOCABULARY)
    assert (
        collect_sorted_tuples(
            decode_ids(encode_texts(documents(spark, []), ranks), ranks)
        )
        == []
    )


@pytest.mark.parametrize(
    "listed",
    [{b"a": 0}, BYTE_VOCABULARY | {b"ab": 5}, BYTE_VOCABULARY | {b"ab": 2**30}],
)
def test_rejects_invalid_vocabulary(listed):
    with pytest.raises(ValueError):
        Ranks.of(listed)


def test_encode_and_decode_digests_match_reference(spark, medium_dir):
    def compute_expected_row(doc_id: int, text: str) -> tuple:
        ids = vocabulary()[1].encode_ordinary(text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (joined_ids, text)
            ),
        )

    rows = pq.read_table(
        medium_dir / "documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert collect_sorted_tuples(
        encode_and_decode(spark, str(medium_dir))
    ) == sort_rows(compute_expected_row(**row) for row in rows)

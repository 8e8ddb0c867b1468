"""Tests that token files round-trip the exact token IDs produced by the tokenizers library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pressgauge.llm import ragged
from pressgauge.llm.tokens import encoder as encoding
from pressgauge.llm.tokens.blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from pressgauge.llm.tokens.dataset import read_token_ids, write_token_ids
from pressgauge.llm.tokens.shard import ShardReader, ShardWriter
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    make_edge_case_rows,
    make_text,
)

FRAGMENTS = [
    *" \n\t.,'a1é😀\u00a0\u2003\u0085\x1c",
    "  ",
    "'s",
    "ll",
    "word",
    "<|endoftext|>",
    "...",
    "\r\n",
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return encoding.TokenEncoder(tokenizer_file().read_text())


def assert_matches_reference_tokenizer(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts))[:-1]
    ] == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 300)),
        min_size=1,
        max_size=9,
    ),
    st.floats(1, 100),
)
def test_blocks_round_trip(runs, percentile):
    values = np.repeat(*zip(*runs))
    words, sizes = encode_blocks(values, percentile)
    np.testing.assert_array_equal(
        decode_blocks(words, ragged.offsets_from_lengths(sizes)[:-1])[: len(values)],
        values,
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE) % 8
    values[[5, 200]] = 2**31
    words, _ = encode_blocks(values, percentile=90)
    assert (words[0], list(words[1:2].tobytes())) == (1_000_000, [3, 28, 2, 0])
    assert len(words) == 2 + 3 * BLOCK_SIZE // 32 + 3


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 1000)
    for seed in range(3):
        assert_matches_reference_tokenizer(encoder, [make_text(3000, seed)])


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    assert_matches_reference_tokenizer(
        encoding.TokenEncoder(tokenizer_file("word_bpe_49k.json").read_text()),
        EDGE_CASE_TEXTS[1:-1],
    )


def test_shard_reader_reads_arbitrary_ranges_and_rejects_truncated_files():
    ids = np.random.default_rng(0).integers(0, 50_000, 2000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, percentile=90)
    for doc_id, token_ids in enumerate(np.split(ids, [1, 700])):
        writer.append(pa.array([doc_id]), token_ids, np.array([len(token_ids)]))
    writer.finish()
    shard_buffer = sink.getvalue()
    reader = ShardReader(pa.BufferReader(shard_buffer))
    for start, end in [(0, 2000), (255, 257), (256, 512), (1999, 2000), (512, 512)]:
        np.testing.assert_array_equal(reader.ids(start, end), ids[start:end])
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard_buffer[:-3]))


def test_dataset_round_trips_rows_in_id_order_and_ignores_orphaned_shards(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        (5, make_text(60_000, 0)),
        *((90 - seed, make_text(seed, seed)) for seed in range(60)),
    ]
    write_token_ids(
        documents(spark, rows), f"{tmp_path}/with space", tokenizer_file(), end_id=0
    )
    (tmp_path / "with space/shards/000000-lost.pfor").write_text(
        "deliberately corrupted for the test"
    )
    actual = sorted(
        collect_dicts(read_token_ids(spark, f"{tmp_path}/with space")),
        key=lambda row: row["start"],
    )

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    start = 0
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    for row, (doc_id, text) in zip(actual, sorted_rows, strict=True):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (
            doc_id,
            start,
            len(ids),
        )
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_ids(documents(spark, []), str(tmp_path), tokenizer_file(), end_id=0)
    assert collect_dicts(read_token_ids(spark, str(tmp_path))) == []

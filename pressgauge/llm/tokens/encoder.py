"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from pressgauge.llm import ragged
from pressgauge.llm.words import from_utf8_bytes, to_utf8_bytes

SPACE, STOPS = 0x20, b".,"
# UTF-8 lead bytes of all non-ASCII whitespace: U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
IS_VISIBLE = np.array(
    [byte > SPACE and byte not in UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The tokenizer uses about 100 bytes of memory per token while encoding, so keep each call small.
ENCODE_CALL_BYTES = 1 << 12
# The piece cache is cleared once it exceeds this size.
MEMORY_BYTES = 48 << 20


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer never merges across the boundary before a space followed by a visible character, or
    between a letter and a following period or comma. Texts are split at these boundaries and each distinct piece is
    encoded once and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = _token_bytes(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

        data, lengths = to_utf8_bytes(texts)
        text_offsets = ragged.offsets_from_lengths(lengths)
        piece_offsets = _find_piece_boundaries(data, text_offsets)
        pieces = from_utf8_bytes(data, piece_offsets).dictionary_encode()
        cache_idx = self._remember(pieces.dictionary)
        dictionary_idx = pieces.indices.to_numpy()
        starts = self._id_edges[cache_idx][dictionary_idx]
        counts = np.diff(self._id_edges)[cache_idx][dictionary_idx]
        pieces_per_text = np.diff(np.searchsorted(piece_offsets, text_offsets))
        return self._piece_ids[ragged.concat_ranges(starts, counts)], ragged.sums(
            counts, pieces_per_text, np.int64
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of each piece. ``pieces`` must be distinct."""
        if (
            self._pieces.nbytes + self._piece_ids.nbytes + self._id_edges.nbytes
            > MEMORY_BYTES
        ):
            self._forget()
        input_idx = pc.index_in(self._pieces, pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid()
        )
        uncached_pieces = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(uncached_pieces))

        ids, id_offsets = self._encode_pieces(uncached_pieces)
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._id_edges = np.concatenate(
            [self._id_edges, len(self._piece_ids) + id_offsets[1:]]
        )
        self._piece_ids = np.concatenate([self._piece_ids, ids])
        return cache_idx

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._piece_ids, self._id_edges = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and per-piece offsets. Pieces that start a word can share a tokenizer call."""
        data, lengths = to_utf8_bytes(pieces)
        byte_offsets = ragged.offsets_from_lengths(lengths)
        starts = byte_offsets[:-1]
        is_word_start = (data[starts] == SPACE) & IS_VISIBLE[
            data[starts + (lengths > 1)]
        ]
        is_chunk_start = ~is_word_start | (
            np.diff(starts // ENCODE_CALL_BYTES, prepend=-1) > 0
        )
        chunks = from_utf8_bytes(data, np.append(starts[is_chunk_start], len(data)))
        ids = np.concatenate(
            [np.empty(0, np.uint32), *map(self._ids, chunks.to_pylist())]
        )
        return ids, np.searchsorted(
            ragged.offsets_from_lengths(self._token_bytes[ids]), byte_offsets
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[space_idx] = IS_VISIBLE[data[space_idx + 1]]
    for punctuation in STOPS:
        preceding_idx = np.flatnonzero(data[1:] == punctuation)
        is_boundary[preceding_idx + 1] = IS_LETTER[data[preceding_idx]]
    # Don't split before a text's last byte, since the lookahead there reads from the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length indexed by id, or None if this tokenizer cannot safely encode texts in pieces."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or {*token.content} & {*" .,"}
            for token in added_tokens.values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths

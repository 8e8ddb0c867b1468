"""Exact counts of all training tokens, and the size-bounded lexicon that is sent to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, octet_length, right, when

from pressgauge.llm.batches import map_batches, slice_text_batches
from pressgauge.sources.files import materialize

# End-of-text marker. It cannot collide with a word, since words are never empty.
END_TOKEN = ""
ENDING_CHARS, MAX_ENDINGS = 2, 255
# Longer tokens are always treated as rare, which bounds the size of the lexicon.
MAX_COMMON_BYTES = 48
# Larger batches leave fewer partial counts for Spark to aggregate.
COUNT_BATCH_BYTES = 10 << 20
# Each batch builds a hash table of the common tokens, so batches are larger here than elsewhere.
LOOKUP_BATCH_BYTES = 4 << 20


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened ASCII-lowercased tokens and the count per text. Each text ends with ``END_TOKEN``."""
    # A trailing space makes the split emit one empty token, which is the end marker.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(
        np.int64
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps tokens to the model's word ids. The common ``tokens`` come first (``END_TOKEN``, then by descending count),
    followed by one shared id for the rare tokens with each frequent suffix in ``endings``, and a final catch-all id.

    A token with count ``c`` has probability ``(c + 1) / mass`` given its word id. The ``mass`` of a shared id includes
    one unseen token, so the probabilities sum to 1.
    """

    tokens: pa.Array
    endings: pa.Array
    mass: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        common_ids = pc.index_in(tokens, self.tokens)
        rare_ids = self._by_ending(tokens.filter(common_ids.is_null())).cast(
            common_ids.type
        )
        return pc.replace_with_mask(
            common_ids, common_ids.is_null(), rare_ids
        ).to_numpy()

    def tied_beyond(self, num_untied: int) -> np.ndarray:
        """Map each word id to itself, except that common tokens after the first ``num_untied`` get their suffix id."""
        word_ids = np.arange(len(self.mass), dtype=np.int32)
        word_ids[num_untied : len(self.tokens)] = self._by_ending(
            self.tokens[num_untied:]
        ).to_numpy()
        return word_ids

    def _by_ending(self, tokens: pa.Array) -> pa.Array:
        suffix_index = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -ENDING_CHARS), self.endings
        ).fill_null(len(self.endings))
        return pc.add(suffix_index, len(self.tokens))


@dataclass(frozen=True)
class Vocabulary:
    """The ``lexicon``, plus the ``token`` and ``count`` of the ``rare`` tokens, which stay in a materialized table."""

    lexicon: Lexicon
    rare: DataFrame
    total: int
    distinct: int


def build_vocabulary(texts: DataFrame, max_common: int) -> Vocabulary:
    """Count all tokens in ``text``. Tasks pre-aggregate, so a frequent token shuffles only one row per task."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNT_BATCH_BYTES):
            tokens, _ = tokenize_texts(batch["text"])
            yield pa.record_batch(
                tokens.value_counts().flatten(), names=["token", "count"]
            )

    partial_counts = map_batches(
        texts.select("text"), count_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = counts.agg(coalesce(F.sum("count"), lit(0)), F.count("*")).first()

    is_short = octet_length("token") <= MAX_COMMON_BYTES
    is_common = is_short & (
        col("count") > _find_rare_count_threshold(counts.filter(is_short), max_common)
    )
    is_common |= col("token") == END_TOKEN
    return Vocabulary(
        _build_lexicon(counts, is_common, total + distinct),
        counts.filter(~is_common),
        total,
        distinct,
    )


def _find_rare_count_threshold(counts: DataFrame, max_common: int) -> int:
    """Return the smallest count that at most ``max_common`` tokens exceed.

    Tokens that occur once are always rare. They train the shared suffix ids to predict where unseen tokens occur.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(desc("count"))
        .limit(max_common + 1)
    )
    frequencies, num_tokens = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    return int(frequencies[np.cumsum(num_tokens) > max_common].max(initial=1))


def _build_lexicon(counts: DataFrame, is_common: Column, total_mass: int) -> Lexicon:
    common = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    words = common.filter(pc.field("token") != END_TOKEN)
    end_rows = common.filter(pc.field("token") == END_TOKEN)
    end_mass = sum(count + 1 for count in end_rows["count"].to_pylist())

    rare_mass = F.sum(when(is_common, 0).otherwise(col("count") + 1)).alias("mass")
    by_suffix = counts.filter(col("token") != END_TOKEN).groupBy(
        right("token", lit(ENDING_CHARS)).alias("ending")
    )
    suffixes = by_suffix.agg(F.count("*").alias("tokens"), rare_mass).orderBy(
        desc("tokens"), "ending"
    )
    suffixes = suffixes.limit(MAX_ENDINGS).toArrow()

    common_mass = words["count"].to_numpy() + 1
    suffix_mass = suffixes["mass"].to_numpy()
    remaining_mass = total_mass - end_mass - common_mass.sum() - suffix_mass.sum()
    mass = np.concatenate(
        [[max(end_mass, 1)], common_mass, suffix_mass + 1, [remaining_mass + 1]]
    )
    tokens = pa.concat_arrays(
        [pa.array([END_TOKEN]), *words["token"].cast(pa.string()).chunks]
    )
    return Lexicon(tokens, suffixes["ending"].combine_chunks().cast(pa.string()), mass)

"""Score documents with a trained language model.

A common token's probability comes directly from the network. A rare token gets the probability of its shared word ID,
multiplied by its fraction of that ID's count. Every factor is normalised, so scores are true log probabilities.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from pressgauge.llm import ragged
from pressgauge.llm.batches import map_texts
from pressgauge.llm.corpus import select_texts
from pressgauge.llm.language_model.bilinear import build_contexts
from pressgauge.llm.language_model.training import LanguageModel
from pressgauge.llm.language_model.vocabulary import LOOKUP_BATCH_BYTES, tokenize_texts
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small, estimate_task_count

# Maximum stored size of the rare-token data that one task may load as the build side of a hash join.
HASH_JOIN_BYTES = 8 << 20


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the full text,
    including the end token. ``base_score`` is the same under an add-one smoothed unigram model,
    ``(c + 1) / (N + V + 1)`` per token.

    Null or empty text is scored as a single end token, and very long text is scored in batches without truncation.
    Null IDs and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    vocabulary = model.vocabulary
    network = model.network
    lexicon = model.vocabulary.lexicon

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        tokens, lengths = tokenize_texts(texts)
        word_ids = lexicon.of(tokens)
        is_known = (
            (np.arange(len(lexicon.mass)) < len(lexicon.tokens)) & (lexicon.mass > 1)
        )[word_ids]
        n_known = ragged.sums(is_known, lengths, np.int64)
        log_smoothed_counts = np.log10(lexicon.mass)[word_ids]
        log_probs = network.log_probabilities(
            build_contexts(word_ids, lengths, network.context), word_ids
        )
        return {
            "n_tokens": lengths,
            "known": n_known,
            "log_counts": ragged.sums(log_smoothed_counts * is_known, lengths),
            "log_per_count": ragged.sums(
                log_probs / np.log(10) - log_smoothed_counts, lengths
            ),
            "unlisted": ragged.to_list_array(
                tokens.filter(~is_known), lengths - n_known
            ),
        }

    output_schema = "n_tokens long, known long, log_counts double, log_per_count double, unlisted array<string>"
    scored_df = map_texts(
        repartition_if_small(select_texts(documents)),
        score_batch,
        output_schema,
        LOOKUP_BATCH_BYTES,
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    unlisted_df = scored_df.select("row", explode("unlisted").alias("token"))
    # A shuffle hash join avoids sorting millions of tokens, but is only safe while build-side partitions are small.
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_hint = (
        "shuffle_hash"
        if estimate_task_count(vocabulary.rare, HASH_JOIN_BYTES) <= shuffle_partitions
        else "merge"
    )
    matches_by_row = unlisted_df.join(vocabulary.rare.hint(join_hint), "token").groupBy(
        "row"
    )
    rare_stats_df = matches_by_row.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )

"""A quality classifier using histogram gradient-boosted trees on document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from pressgauge.llm import ragged
from pressgauge.llm.batches import map_texts
from pressgauge.llm.boosting import BoostedTrees, fit_boosted_trees, sigmoid
from pressgauge.llm.corpus import select_texts, uniform
from pressgauge.llm.words import Words, to_utf8_bytes
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small

STATISTICS = (
    *("words", "bytes_per_word", "words_per_line", "distinct_lines"),
    *(
        "distinct_words",
        "commonest_word",
        "distinct_pairs",
        "commonest_pair",
        "stutters",
    ),
    *("short_words", "long_words", "shouted_words", "letterless_words"),
    *("capitals", "digits", "stops", "commas", "exclamations", "symbols"),
)
# Character classes whose fraction of the text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
SHORT_WORD, LONG_WORD = 3, 20


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Most are ratios, which are 0 when the denominator is 0."""
    words = Words.of(texts)
    text_bytes, byte_lengths = to_utf8_bytes(texts)
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()

    has_previous = ragged.concat_ranges(0, words.counts) > 0
    previous_codes = np.where(has_previous, np.roll(words.codes, 1), -1)
    bigram_codes = (
        pa.array(previous_codes.astype(np.int64) << 32 | words.codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_masks = {
        "short_words": word_lengths <= SHORT_WORD,
        "long_words": word_lengths >= LONG_WORD,
        "shouted_words": np.asarray(pc.utf8_is_upper(words.distinct))
        & (word_lengths > 1),
        "letterless_words": ~np.asarray(
            pc.match_substring_regex(words.distinct, r"[A-Za-z]|[^\x00-\x7F]")
        ),
    }

    totals = {
        name: ragged.sums(mask[words.codes], words.counts)
        for name, mask in word_masks.items()
    }
    totals["distinct_words"], totals["commonest_word"] = _distinct_and_max_counts(
        words.codes, words.counts
    )
    totals["distinct_pairs"], totals["commonest_pair"] = _distinct_and_max_counts(
        bigram_codes, words.counts
    )
    totals["stutters"] = ragged.sums(previous_codes == words.codes, words.counts)
    totals["bytes_per_word"] = byte_lengths
    features = {
        name: values / np.maximum(words.counts, 1) for name, values in totals.items()
    }
    features["words"], features["words_per_line"] = (
        words.counts,
        words.counts / line_counts,
    )
    features["distinct_lines"] = (
        _distinct_and_max_counts(line_codes, line_counts)[0] / line_counts
    )
    byte_counts = np.bincount(
        ragged.owners(byte_lengths) << 8 | text_bytes, minlength=256 * len(texts)
    ).reshape(-1, 256)
    for name, characters in CHARACTER_CLASSES.items():
        features[name] = byte_counts[:, list(characters.encode())].sum(
            axis=1
        ) / np.maximum(byte_lengths, 1)
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_rounds: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
    seed: int = 42,
) -> BoostedTrees:
    """Train a model to predict ``labels.quality`` on a random sample of at most ``max_examples`` labelled documents.

    Only the text statistics are collected to the driver. Labels that are null, not 0 or 1, conflicting or without a
    matching document are dropped, and examples are deduplicated by id. The model does not depend on row order or
    partitioning.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    # Downsample first so the top-k does not collect ``max_examples`` rows from every partition.
    draw = uniform(seed, "doc_id")
    downsampled = consistent_labels.filter(
        draw < 2 * max_examples / max(consistent_labels.count(), 1)
    )
    sample = materialize(downsampled.orderBy(draw).limit(max_examples))

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "statistics": ragged.to_list_array(
                compute_text_statistics(texts).ravel(),
                np.full(len(texts), len(STATISTICS)),
            )
        }

    labelled = repartition_if_small(select_texts(documents)).join(
        broadcast(sample), "doc_id"
    )
    with_features = map_texts(labelled, extract_features, "statistics array<float>")
    examples = (
        with_features.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(
        feature_matrix,
        examples["label"].to_numpy(),
        num_rounds,
        max_depth,
        learning_rate,
    )


def classify_documents(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if score >= 0.5) for each input row.

    The score depends only on the text, which is never truncated. A null text is scored as empty, and null ids and
    duplicate rows are scored like any others. Empty input returns no rows, and other columns are ignored. A model
    trained without labels scores 0.5.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": sigmoid(model.log_odds(compute_text_statistics(texts)))}

    scored = map_texts(
        repartition_if_small(select_texts(documents)), score_batch, "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _distinct_and_max_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each list of codes, return the number of distinct codes and the count of the most frequent one."""
    keys, occurrences = np.unique(
        ragged.owners(lengths) << 32 | codes, return_counts=True
    )
    max_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_counts, keys >> 32, occurrences)
    return np.bincount(keys >> 32, minlength=len(lengths)), max_counts

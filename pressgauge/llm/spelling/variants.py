"""Build a corpus vocabulary and map each rare spelling to its canonical form."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from pressgauge.llm.corpus import select_texts
from pressgauge.llm.spelling.neighbours import INDEX_WORDS, find_nearest_words
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small

# Matches a run of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingConfig:
    """Variant grouping thresholds. Eligible words have at least ``min_letters`` code points and ``min_count`` occurrences.

    A neighbour becomes a word's ``form`` only if it is at least ``dominance`` times as frequent, which prevents cycles.
    """

    min_letters: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self) -> None:
        if self.min_letters < 1 or self.dominance <= 1:
            raise ValueError("min_letters must be at least 1 and dominance above 1")


def extract_word_occurrences(
    documents: DataFrame, word_pattern: str = LETTERS_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``word_pattern`` in the full texts, lowercasing only A to Z.

    Null or empty texts produce no rows, duplicate rows are each processed, and other columns are ignored.
    """
    word = explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    # F.translate is slow, so use it only for words with non-ASCII letters.
    is_ascii = octet_length("word") == char_length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return (
        repartition_if_small(select_texts(documents))
        .select("doc_id", word)
        .withColumn("word", lowercased)
    )


def group_variants(
    occurrences: DataFrame,
    config: SpellingConfig = SpellingConfig(),
    max_index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return one row per distinct eligible ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is the word's most
    frequent neighbour, with ties broken by code-point order, or null if that neighbour is below the ``dominance``
    ratio. ``root`` is the last word in the chain of ``form`` links, or the word itself if it has no form.

    Every row of ``occurrences`` is counted, including duplicates. Null and empty words are excluded, and there is no
    maximum word length. Empty input returns no rows, and other columns are ignored.
    """
    counts_df = (
        occurrences.filter(char_length("word") >= config.min_letters)
        .groupBy("word")
        .count()
    )
    vocabulary = materialize(
        counts_df.toDF("word", "n").filter(col("n") >= config.min_count)
    )
    is_variant = col("rival_n") >= config.dominance * col("n")
    words_df = vocabulary.join(
        find_nearest_words(vocabulary, max_index_words), "word", "left"
    ).select(
        "word",
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("rival")).alias("form"),
        when(is_variant, col("rival_n")).alias("form_n"),
    )
    words_df = materialize(words_df)
    resolved_df = words_df.join(
        _resolve_form_roots(words_df), "form", "left"
    ).withColumn("root", coalesce("root", "form"))
    canonical_df = words_df.filter("form IS NULL").withColumn("root", col("word"))
    return (
        resolved_df.filter("form IS NOT NULL")
        .unionByName(canonical_df)
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def _resolve_form_roots(words_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that is itself a variant. Pointer jumping doubles the hops per iteration."""
    variants_df = words_df.filter("form IS NOT NULL")
    forms_df = variants_df.select("form").distinct()
    links_df = materialize(
        variants_df.selectExpr("word AS form", "form AS root", "true AS moved").join(
            forms_df, "form"
        )
    )
    while not links_df.filter("moved").isEmpty():
        next_hop_df = links_df.selectExpr("form AS root", "root AS further")
        joined_df = links_df.join(next_hop_df, "root", "left")
        links_df = materialize(
            joined_df.selectExpr(
                "form", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
            )
        )
    return links_df.drop("moved")

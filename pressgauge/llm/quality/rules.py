"""Quality rules: heuristics that flag short or repetitive texts, and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted to a trusted target and one to the raw
corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). Everything here runs as
Spark expressions, and no text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pressgauge.llm.corpus import WORD_PATTERN, let, sanitize_text, split_words
from pressgauge.sources.sizing import repartition_if_small

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
POSITION_BITS = 31
# Log ratios are fixed-point integers at this scale, so their sum is exact and a verdict never depends on rounding.
UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    ``min_log_ratio`` is in nats per n-gram. It is negative because text that resembles the trusted target scores about
    zero when the corpus is already clean.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.05


@dataclass(frozen=True)
class NgramRatio:
    """``log(p_trusted / p_raw)`` for each hash bucket, scaled by ``UNITS_PER_NAT``."""

    units: tuple[int, ...]

    def mean(self, ngrams: Column) -> Column:
        """Return the mean log ratio over an array of n-gram hashes, or 0 if it is empty."""
        # A single string that the optimizer constant-folds into an array is far cheaper to build than a literal per bucket.
        log_ratios = split(lit(",".join(map(str, self.units))), ",").cast(
            "array<double>"
        )
        total = aggregate(
            ngrams,
            lit(0.0),
            lambda acc, ngram: acc + log_ratios[_ngram_bucket(ngram, len(self.units))],
        )
        return total / UNITS_PER_NAT / greatest(size(ngrams), lit(1))


def fit_ngram_ratio(
    trusted: DataFrame, corpus: DataFrame, buckets: int = 2**15, caution: float = 1.5
) -> NgramRatio:
    """Fit log ratios from the ``text`` n-gram counts of both tables. Each task shuffles at most one row per bucket.

    Each trusted count is shrunk by up to ``caution`` standard errors towards the count expected from the corpus. This
    keeps sampling noise in a small target from penalizing good texts outside it. An empty target gives all zeros.
    """
    trusted_counts = _count_ngram_buckets(trusted, buckets)
    raw_counts = _count_ngram_buckets(corpus, buckets)
    scale = sum(trusted_counts) / (sum(raw_counts) + buckets)

    def compute_log_ratio(trusted_count: int, raw_count: int) -> int:
        expected = (raw_count + 1) * scale
        margin = caution * math.sqrt(expected)
        smoothed = min(max(expected, trusted_count - margin), trusted_count + margin)
        return round(UNITS_PER_NAT * math.log((smoothed + 1) / (expected + 1)))

    return NgramRatio(tuple(map(compute_log_ratio, trusted_counts, raw_counts)))


def evaluate_quality_rules(
    documents: DataFrame, ratio: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the quality metrics of the full text, and the verdict for each input row.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by any trigram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated ones;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is greater than or equal to the threshold.

    A null text is treated as empty, so all its metrics are 0. Null ids and duplicate rows are evaluated like any others.
    Empty input returns no rows, and other columns are ignored. A text of n words takes O(n log n) time.
    """
    return repartition_if_small(documents).select(
        "doc_id", _verdict_generator(ratio, rules)
    )


def filter_by_quality(
    documents: DataFrame, ratio: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all columns unchanged regardless of their names."""
    return (
        repartition_if_small(documents)
        .select(struct("*").alias("row"), _verdict_generator(ratio, rules))
        .filter("kept")
        .select("row.*")
    )


def _verdict_generator(ratio: NgramRatio, rules: QualityRules) -> Column:
    """Return a single-row generator. It blocks predicate pushdown, which would compute its columns twice."""

    def compute_metrics(
        text: Column, words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(
                _extend_ngram_hashes(bigrams, unigrams, WINDOW_WORDS)
            ),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(
            *count_cols, ratio.mean(concat(unigrams, bigrams)).alias("log_ratio")
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics.log_ratio >= rules.min_log_ratio)
        verdict = (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField("kept", passed)
        )
        return verdict.withField("log_ratio", metrics.log_ratio)

    def metrics_from_words(text: Column, words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        return let(
            hashes,
            lambda unigrams: let(
                _extend_ngram_hashes(unigrams, unigrams, 2),
                partial(compute_metrics, text, words, unigrams),
            ),
        )

    metrics = let(
        sanitize_text(),
        lambda text: let(
            split_words(text), lambda words: metrics_from_words(text, words)
        ),
    )
    return inline(array(let(metrics, apply_rules)))


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _extend_ngram_hashes(ngrams: Column, unigrams: Column, n: int) -> Column:
    """Compute n-gram hashes from the (n-1)-gram hashes. N-grams at the end of the text are truncated."""
    return zip_with(
        ngrams,
        F.slice(unigrams, n, size(unigrams)),
        lambda ngram, word: xxhash64(ngram, word),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams, which are found by sorting so that duplicates are adjacent.

    Integers sort far faster than structs, so a first sort on half of each hash narrows the search to likely duplicates.
    The two truncated trigrams at the end of the text never have a duplicate.
    """

    def find_repeat_positions(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda key, pos: shiftleft(key, POSITION_BITS).bitwiseOR(pos)
        )
        candidates = _filter_duplicates_by_key(
            packed, lambda value: shiftright(value, POSITION_BITS)
        )
        positions = transform(
            candidates, lambda value: value.bitwiseAND(2**POSITION_BITS - 1)
        )
        keyed = transform(
            positions, lambda pos: struct(hashes[pos].alias("key"), pos.alias("place"))
        )
        return sort_array(
            _filter_duplicates_by_key(keyed, lambda trigram: trigram.key).place
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0).cast("long"), lambda acc, length: acc + length)

    return let(let(trigrams, find_repeat_positions), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_ngram_buckets(documents: DataFrame, buckets: int) -> list[int]:
    words = repartition_if_small(documents).select(
        split_words(sanitize_text()).alias("word")
    )
    next_words = F.slice("word", 2, size("word")).alias("following")
    bigrams = words.select(inline(arrays_zip("word", next_words)))
    word_hash = xxhash64("word")
    next_word_hash = when(col("following").isNotNull(), xxhash64("following"))
    ngrams = bigrams.select(
        explode(array(word_hash, xxhash64(word_hash, next_word_hash))).alias("ngram")
    )
    counts = dict(
        ngrams.groupBy(_ngram_bucket(col("ngram"), buckets)).count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _ngram_bucket(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets))

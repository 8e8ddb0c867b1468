"""Deduplicate runs of lines using a suffix array over line hashes.

A unique line cannot be part of a duplicate run, so documents are split into *segments* of repeated lines. Identical
segments are indexed once, and every occurrence after the first is a full duplicate. For the first occurrence, the
suffix array intervals give the length of the duplicate run that starts at each line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pressgauge.llm.corpus import WORD_PATTERN, document_key, let, sanitize_text
from pressgauge.llm.dedup.earlier_runs import longest_previous_factors
from pressgauge.llm.dedup.suffix_array import build_suffix_array
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small


def remove_repeated_runs(
    documents: DataFrame, min_words: int = 4, min_copies: int = 5
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the maximal ``removed`` line runs for each input row.

    A line is removed if it belongs to a run that also starts earlier, either in a document with a lower ``doc_id`` or
    in the same document. Only coincidental matches between unrelated texts are retained: runs that both have fewer than
    ``min_words`` words and occur fewer than ``min_copies`` times. With ``min_words=1``, all duplicates are removed.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines do not count towards or
    interrupt a run, and are removed only from inside one. Each run has a zero-based ``start`` and exclusive ``end``.

    Null and empty texts are returned unchanged. Null ids sort first, and ties on id are broken by text hash. Rows with
    the same id and text are treated as one document and get the same result. Empty input returns no rows, and other
    columns are ignored. A document of n lines takes O(n log n) time.
    """
    segments = materialize(_find_repeated_segments(documents, min_copies))
    segments_with_copies = segments.join(
        materialize_lookup_table(_find_copied_runs(segments)),
        ["document", "start"],
        "left",
    )
    removals = materialize_lookup_table(
        _merge_copied_runs(segments_with_copies, min_words)
    )
    joined = documents.select("doc_id", "text", document_key().alias("document")).join(
        removals, "document", "left"
    )
    text = when(col("removed").isNull(), col("text")).otherwise(
        _remove_line_runs(col("text"), col("removed"))
    )
    return joined.select(
        "doc_id", text.alias("text"), coalesce("removed", array()).alias("removed")
    )


def _find_repeated_segments(documents: DataFrame, min_copies: int) -> DataFrame:
    """Return all maximal segments of repeated lines, with ``start`` as an index into the non-blank lines.

    ``symbols`` holds the line hashes, ``numbers`` the line numbers and ``words`` the word counts. ``frequent`` flags
    the lines that occur at least ``min_copies`` times.
    """

    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(btrim(line, lit(" \t\v\f\r")))
        word_count = regexp_count(line, lit(WORD_PATTERN))
        return struct(
            line_hash.alias("symbol"),
            line_number.alias("number"),
            word_count.alias("words"),
        )

    non_blank_lines = F.filter(
        transform(split(sanitize_text(), "\n"), to_line_struct),
        lambda line: line.words > 0,
    )
    keyed_documents = repartition_if_small(documents).select(
        document_key().alias("document"), non_blank_lines.alias("lines")
    )
    keyed_documents = materialize(keyed_documents.dropDuplicates(["document"]))
    lines = keyed_documents.select(
        "document", posexplode("lines").alias("place", "line")
    ).select("*", "line.symbol")
    is_frequent = (col("count") >= min_copies).alias("frequent")
    repeated_hashes = materialize_lookup_table(
        lines.groupBy("symbol")
        .count()
        .filter("count > 1")
        .select("symbol", is_frequent)
    )

    repeated_lines = lines.join(repeated_hashes, "symbol").withColumn(
        "line", col("line").withField("frequent", col("frequent"))
    )
    # Gaps and islands: line position minus row number is constant within a segment.
    segment_key = col("place") - row_number().over(
        Window.partitionBy("document").orderBy("place")
    )
    sorted_lines = sort_array(collect_list(struct("place", "line"))).line.alias("lines")
    grouped = repeated_lines.withColumn("gaps", segment_key).groupBy("document", "gaps")
    return grouped.agg(F.min("place").alias("start"), sorted_lines).select(
        "document",
        "start",
        col("lines.symbol").alias("symbols"),
        col("lines.number").alias("numbers"),
        col("lines.words").alias("words"),
        col("lines.frequent").alias("frequent"),
    )


def _find_copied_runs(segments: DataFrame) -> DataFrame:
    """Return ``copies`` for each segment's first occurrence: the ``offset`` and length of every run seen earlier."""
    distinct_segments = segments.groupBy("symbols").agg(
        F.min(struct("document", "start")).alias("first")
    )
    distinct_segments = materialize(
        distinct_segments.withColumn("sequence", monotonically_increasing_id())
    )
    suffixes = build_suffix_array(distinct_segments).join(
        distinct_segments.select("sequence", "first.document.*", "first.start"),
        "sequence",
    )
    runs = longest_previous_factors(suffixes, "doc_id", "text_hash", "start", "offset")
    copies = collect_list(when(col("copied") > 0, struct("offset", "copied"))).alias(
        "copies"
    )
    return runs.groupBy(struct("doc_id", "text_hash").alias("document"), "start").agg(
        copies
    )


def _merge_copied_runs(segments: DataFrame, min_words: int) -> DataFrame:
    """Filter out coincidental matches and merge adjacent or overlapping duplicate runs per ``document``."""

    def has_min_words(run: Column) -> Column:
        # Every line has at least one word, so summing the first min_words lines is enough.
        word_counts = F.slice(
            "words", run.offset + 1, least(run.copied, lit(min_words))
        )
        return (
            aggregate(word_counts, lit(0), lambda acc, count: acc + count) >= min_words
        )

    def should_remove(run: Column) -> Column:
        return col("frequent")[run.offset] | has_min_words(run)

    def to_span(run: Column) -> Column:
        # Each line of a frequent run is itself a frequent run, so short runs are evaluated line by line.
        stop = run.offset + when(has_min_words(run), run.copied).otherwise(1)
        line_range = col("numbers")[run.offset].alias("start"), (
            col("numbers")[stop - 1] + 1
        ).alias("end")
        return struct(
            (col("start") + run.offset).alias("place"),
            (col("start") + stop).alias("stop"),
            *line_range
        )

    def to_suffix_run(_: Column, offset: Column) -> Column:
        return struct(offset.alias("offset"), (size("words") - offset).alias("copied"))

    # A duplicate segment of more than min_words lines meets the word minimum, so its first run covers the rest.
    copies = coalesce(
        "copies", transform(F.slice("words", 1, min_words), to_suffix_run)
    )
    spans = segments.select(
        "document", inline(transform(F.filter(copies, should_remove), to_span))
    )
    document_window = Window.partitionBy("document").orderBy("place")
    max_previous_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "opens", col("place") > coalesce(max_previous_stop, lit(-1))
    )
    runs = spans.withColumn("run", count_if("opens").over(document_window)).groupBy(
        "document", "run"
    )
    runs = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("lines")
    )
    return runs.groupBy("document").agg(
        sort_array(collect_list("lines")).alias("removed")
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs.end, 0)
        ends = array_append(runs.start, size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")

"""Helpers shared by all corpus operators: word splitting, fold assignment and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    replace,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

from pressgauge.session import configure_shuffle_partitions
from pressgauge.sources.sizing import estimate_bytes, estimate_task_count

DEFAULT_PARTITIONS = 200
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a data directory.

    Increases the shuffle partition count if the table is too large for Spark's default, unless the session sets one.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if estimate_task_count(df) > DEFAULT_PARTITIONS:
        configure_shuffle_partitions(spark, estimate_bytes(df))
    return df


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by replacement characters."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions with operator columns."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def split_words(text: Column) -> Column:
    """Split text into the matches of ``WORD_PATTERN``. Splitting on a literal space is much faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key() -> Column:
    """Build the key for joining results back to documents. Unlike ``doc_id``, it handles null and duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and add the ``document`` join key."""
    return documents.select(struct("*").alias("row"), document_key().alias("document"))


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in the open interval (0, 1), so task retries are deterministic."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluated once. The optimizer may inline plain columns into per-element lambdas."""
    return transform(array(value), lambda x: body(x))[0]

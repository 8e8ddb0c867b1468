"""Corpus processing jobs that run on the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from pressgauge.llm.bpe.codec import decode_ids, encode_texts
from pressgauge.llm.bpe.ranks import Ranks
from pressgauge.llm.corpus import read_corpus_table, in_fold
from pressgauge.llm.decontamination.search import find_leaks
from pressgauge.llm.dedup.line_runs import remove_repeated_runs
from pressgauge.llm.dedup.near_duplicates import find_duplicate_clusters
from pressgauge.llm.extraction.main_text import (
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from pressgauge.llm.language_model.scoring import score_documents
from pressgauge.llm.language_model.training import fit_language_model
from pressgauge.llm.mixing import allocate_copies, cyclic_weights
from pressgauge.llm.quality.classifier import classify_documents, fit_quality_classifier
from pressgauge.llm.quality.rules import (
    NgramRatio,
    fit_ngram_ratio,
    evaluate_quality_rules,
)
from pressgauge.llm.secret_scan import SECRET_RULES, find_secrets
from pressgauge.llm.tokens.dataset import read_token_ids, write_token_ids
from pressgauge.sources.files import new_scratch_path
from pressgauge.sources.sizing import repartition_if_small

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_BROADCAST_IDS = 1_000_000


def pack_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as blocks of token ids, read the files back, and return a checksum per document."""
    return write_and_verify_token_ids(read_corpus_table(spark, data_dir, "documents"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and maximum ``overlap``."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability. One seventh of the ids are ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.total).cast("long").alias("train_tokens")
    scored_df = score_documents(documents, model)
    count_cols = "n_tokens", "n_known", train_tokens
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using documents labelled good as the target distribution."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality_rules(
        documents,
        fit_trusted_ngram_ratio(
            documents, read_corpus_table(spark, data_dir, "labels")
        ),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages, fit_extractor(generate_training_pages(pages))
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. Labels for a third of the ids are ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classify_documents(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a corpus-sized mix with source weights 5, 2, 1."""
    documents = read_corpus_table(spark, data_dir, "documents")
    allocation_df = allocate_copies(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    words_taken = (col("size") * col("copies")).alias("taken")
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", words_taken, "copies", "source"
    )


def dedup_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus, keeping coincidental repeats."""
    deduped_df = remove_repeated_runs(read_corpus_table(spark, data_dir, "documents"))
    n_removed_lines = aggregate(
        "removed", lit(0), lambda acc, run: acc + run.end - run.start
    )
    count_cols = size("removed").cast("long").alias(
        "n_removed_runs"
    ), n_removed_lines.cast("long").alias("n_removed_lines")
    return deduped_df.select("doc_id", "text", *count_cols)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets by kind and verdict, treating sources as owners and documents as repositories."""

    def format_spans(secrets: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s[start_field], s.end)),
            ",",
        )

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda s: s[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_kinds = [rule.name for rule in SECRET_RULES if rule.base]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        sha2(
            format_spans(F.filter("secrets", lambda s: s.kind.isin(base_kinds))), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
        format_spans(
            F.filter("secrets", lambda s: s.verdict == "live"), "value_start"
        ).alias("live_values"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging all but the first document in each cluster as duplicates."""
    clusters_df = find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    ranks = Ranks.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_trusted_ngram_ratio(documents: DataFrame, labels: DataFrame) -> NgramRatio:
    """Fit the n-gram ratio between documents with a ``quality`` label of 1 and the full corpus."""
    # Ids compress very well, so choose the join strategy by row count rather than file size.
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    trusted_ids = trusted_ids.hint(
        "broadcast" if trusted_ids.count() <= MAX_BROADCAST_IDS else "merge"
    )
    return fit_ngram_ratio(
        repartition_if_small(documents).join(trusted_ids, "doc_id", "left_semi"),
        documents,
    )


def write_and_verify_token_ids(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids, read them back, and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a scratch directory that lasts for the lifetime of the application.
    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or new_scratch_path(documents.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_ids(documents, output_dir, tokenizer_file, END_ID)
    stored_df = read_token_ids(documents.sparkSession, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )

"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the schema
of ``documents``, including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from pressgauge.llm.corpus import read_corpus_table
from pressgauge.llm.decontamination.search import decontaminate_documents
from pressgauge.llm.dedup.near_duplicates import deduplicate_documents
from pressgauge.llm.mixing import cyclic_weights, resample_documents
from pressgauge.llm.quality.rules import filter_by_quality
from pressgauge.llm.queries import (
    SOURCE_WEIGHTS,
    write_and_verify_token_ids,
    fit_trusted_ngram_ratio,
)
from pressgauge.sources.files import materialize, scratch_scope, temporary_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled as high quality.

    Null and empty texts count as too short. Long texts are not truncated. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(
        docs, fit_trusted_ngram_ratio(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, and identical rows count as duplicates. Long texts are not truncated. Null
    ids sort last, and ties are broken by a hash of the text.
    """
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy, paraphrase or quote an item in ``benchmark``.

    Null and empty texts are kept. Long texts are not truncated. Duplicate rows are all kept or all dropped.
    """
    return decontaminate_documents(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, preserving their ids, so each source has its target share of the word count.

    Null sources form one group, and null and empty texts count as zero words. Long texts are never split or truncated.
    Duplicate rows are sampled together, and sampling is deterministic across runs.
    """
    return resample_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token ids and return each document's position, length and checksum in the output files.

    A null or empty text encodes to just the end-of-text id. Long texts are not truncated, and duplicate rows are all
    written. Files go to the new directory ``output_dir``; if omitted, they are kept only until the application exits.
    """
    return write_and_verify_token_ids(docs, output_dir)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, persisting the token files to ``output_dir`` if given.

    Each stage's output is checkpointed as Parquet in the shared directory. When a stage finishes, its input and
    intermediate files are deleted, so the directory never holds more than two copies of the corpus.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as checkpoint_stack:
        for stage in filter_stages:
            with checkpoint_stack.pop_all():
                path = checkpoint_stack.enter_context(temporary_path(spark))
                with scratch_scope(spark):
                    stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        return materialize(final_stage(spark, docs, sf_dir, output_dir))

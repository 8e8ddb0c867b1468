"""Cluster near-duplicate documents using DartMinHash signatures and locality-sensitive hashing (LSH).

1. Exact duplicates are collapsed into one representative, the *node*.
2. Nodes with the same band key share a bucket. Exact similarity is computed only against the bucket's most central
   member, so the cost is linear in the bucket size.
3. If the other members of a bucket do not all end up in one cluster, edges may have been missed. Those members go
   through an exact set similarity join that searches only for edges between different clusters.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from pressgauge.llm.batches import map_texts
from pressgauge.llm.corpus import document_key, to_keyed_rows, sanitize_text
from pressgauge.llm.dedup.components import connected_components
from pressgauge.llm.dedup.set_join import find_cross_cluster_pairs, filter_similar_pairs
from pressgauge.llm.dedup.shingles import Shingles
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small

# DartMinHash uses far more memory than its input text, so signatures are computed in small batches.
SIGNATURE_BATCH_BYTES = 128 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their count-weighted shingle Jaccard similarity reaches ``threshold``.

    With 25 ``bands`` of 5 ``rows``, the LSH false negative rate is 1 in 20,000 at a similarity of 0.8, and 1 in two
    million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5


def find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    A cluster is a connected component of matching documents. Its id is its smallest ``doc_id``, or null if all its ids
    are null. Case and whitespace differences are ignored. A text shorter than one shingle matches only texts with the
    same words, so all null, empty and blank texts form one cluster. Identical rows count as duplicates, empty input
    returns no rows, and other columns are ignored. Texts are compared in full, without truncation.
    """
    clusters = _assign_clusters(documents, similarity)
    return clusters.select(
        "document.doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def deduplicate_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each cluster, with all columns unchanged.

    Clusters are defined by :func:`find_duplicate_clusters`, so one row is retained for all null, empty and blank texts,
    and one for each group of identical rows. Null ids sort last, and ties on id are broken by text hash. Texts are
    compared in full, without truncation, and empty input returns no rows.
    """
    document_counts = (
        _assign_clusters(documents, similarity)
        .filter("class_size > 1")
        .groupBy("document", "first")
        .count()
    )
    is_canonical = col("document") == col("first")
    duplicate_keys = materialize_lookup_table(
        document_counts.filter(~is_canonical | (col("count") > 1)).select(
            "document", is_canonical.alias("stays")
        )
    )
    keyed_rows = to_keyed_rows(documents)
    unaffected_rows = keyed_rows.join(duplicate_keys, "document", "left_anti")
    if (repeated_canonical_keys := duplicate_keys.filter("stays")).isEmpty():
        return unaffected_rows.select("row.*")
    return unaffected_rows.union(
        keyed_rows.join(
            repeated_canonical_keys, "document", "left_semi"
        ).dropDuplicates(["document"])
    ).select("row.*")


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, its cluster's canonical key (``first``) and the ``class_size``."""

    def compute_band_keys(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "bands": Shingles.of(texts, similarity.shingle_words).band_keys(
                similarity.bands, similarity.rows
            )
        }

    texts = repartition_if_small(
        documents.select(
            document_key().alias("document"), sanitize_text().alias("text")
        )
    )
    signatures = map_texts(
        texts.withColumn("digest", unhex(md5("text"))),
        compute_band_keys,
        "bands array<long>",
        SIGNATURE_BATCH_BYTES,
    )
    signatures = materialize(
        signatures.withColumn("row", monotonically_increasing_id())
    )
    nodes = materialize_lookup_table(
        signatures.groupBy("digest").agg(F.min("row").alias("node"))
    )
    representatives = signatures.withColumnRenamed("row", "node").join(
        nodes, "node", "left_semi"
    )

    roots = materialize_lookup_table(
        _find_cluster_roots(representatives, texts, similarity), stored=True
    )
    members = materialize(
        _with_root(signatures.join(nodes, "digest"), roots).select("document", "root")
    )
    canonical_key = F.min(
        struct(col("document.doc_id").isNull(), "document")
    ).document.alias("first")
    return members.join(
        materialize_lookup_table(
            members.groupBy("root").agg(canonical_key, count("*").alias("class_size"))
        ),
        "root",
    )


def _find_cluster_roots(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the node similarity graph."""

    def compute_shingle_sets(texts: pa.Array) -> dict[str, pa.Array]:
        return {"elements": Shingles.of(texts, similarity.shingle_words).occurrences()}

    buckets = materialize(_find_lsh_candidates(representatives))
    candidate_nodes = materialize_lookup_table(
        representatives.join(buckets, "node", "left_semi").select("document", "node")
    )
    candidate_texts = (
        texts.join(candidate_nodes, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    sets = materialize(
        map_texts(candidate_texts, compute_shingle_sets, "elements array<long>")
    )

    candidate_pairs = buckets.filter(col("node") != col("partner"))
    roots = connected_components(
        filter_similar_pairs(
            candidate_pairs.select("node", "partner").distinct(),
            sets,
            similarity.threshold,
        )
    )

    root_lookup = materialize_lookup_table(roots, stored=True)
    bucket_status = (
        _with_root(candidate_pairs, root_lookup)
        .groupBy("band")
        .agg((F.min("root") < F.max("root")).alias("divided"))
    )
    unresolved_nodes = (
        candidate_pairs.join(
            materialize_lookup_table(bucket_status.filter("divided")), "band"
        )
        .select("node")
        .distinct()
    )
    unresolved_sets = _with_root(
        sets.join(materialize_lookup_table(unresolved_nodes), "node", "left_semi"),
        root_lookup,
    )
    cross_cluster_pairs = materialize(
        find_cross_cluster_pairs(unresolved_sets, similarity.threshold)
    )
    return (
        roots
        if cross_cluster_pairs.isEmpty()
        else connected_components(roots.union(cross_cluster_pairs))
    )


def _find_lsh_candidates(representatives: DataFrame) -> DataFrame:
    """Return ``band``, ``node`` and ``partner`` for every LSH bucket with more than one node.

    The partner is the member with the largest total bucket size. Among edited copies, this is the one closest to the
    original.
    """
    band_entries = representatives.select("node", explode("bands").alias("band"))
    collisions = band_entries.join(
        materialize_lookup_table(
            band_entries.groupBy("band").count().filter("count > 1")
        ),
        "band",
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        collisions.select("band", "node", total_bucket_size.alias("company"))
    )
    bucket_centres = members.groupBy("band").agg(
        F.max(struct("company", "node")).node.alias("partner")
    )
    return members.join(materialize_lookup_table(bucket_centres), "band").drop(
        "company"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))

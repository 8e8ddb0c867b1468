"""Detect benchmark items in a corpus: retrieve candidates by latent cosine similarity, then verify them exactly.

The benchmark is shipped to the executors in blocks of bounded size, which avoids shuffling document text.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from pressgauge.llm import ragged
from pressgauge.llm.batches import (
    Batches,
    map_texts,
    sum_over_partitions,
    slice_text_batches,
)
from pressgauge.llm.corpus import document_key, to_keyed_rows, sanitize_text
from pressgauge.llm.decontamination.evidence import LeakCriteria
from pressgauge.llm.decontamination.items import BenchmarkIndex
from pressgauge.llm.decontamination.latent import (
    LatentSpace,
    fit_latent_space,
    compute_idf,
    normalized_tfidf_weights,
)
from pressgauge.llm.decontamination.passages import (
    BLANK,
    BUCKETS,
    Passages,
    count_prior_occurrences,
    hash_terms,
)
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small

logger = logging.getLogger(__name__)

LEAKS_TYPE = "array<struct<item_id:long,overlap:double,evidence:string>>"
# A paraphrase may be this many times as long as the original item.
SPAN_LENGTH_FACTOR = 1.25
# Candidates whose exact TF-IDF cosine is below this fraction of the threshold are treated as false positives.
CHANCE_MATCH_SHARE = 0.5
COSINES_AT_ONCE, PAIRS_AT_ONCE = 1 << 21, 1 << 15


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Documents are split into passages of ``passage_terms`` terms with 50% overlap, and items into passages twice as
    long. The IDF weights and the ``rank``-dimensional latent space are fitted on all passages, and all are searched.
    A pair is a candidate if its cosine is at least ``min_cosine`` times that of an exact copy of the item. Each
    ``block_bytes`` of benchmark text gets its own latent space and corpus search, which bounds memory use per task.
    """

    passage_terms: int = 32
    rank: int = 128
    min_cosine: float = 0.25
    block_bytes: int = 16 << 20
    seed: int = 42


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every input row. Each leak has ``item_id``, ``overlap`` and ``evidence``.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and
    punctuation. Each item is listed once per document with its highest overlap, ordered by id; items with identical
    text are all listed.

    Null or empty texts never match. Null ids are preserved on both sides, and duplicate rows get identical results.
    An empty corpus gives no rows, and an empty benchmark gives no leaks. Other columns are ignored. Texts are searched
    in full, in fixed-size chunks. Items that contain no terms are logged in a warning.
    """
    keys = documents.select("doc_id", document_key().alias("document"))
    joined_df = keys.join(
        _find_contaminated_documents(documents, benchmark, retrieval, evidence),
        "document",
        "left",
    )
    return joined_df.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def decontaminate_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, leaving all columns unchanged."""
    contaminated_df = _find_contaminated_documents(
        documents, benchmark, retrieval, evidence
    )
    return (
        to_keyed_rows(documents)
        .join(contaminated_df, "document", "left_anti")
        .select("row.*")
    )


def _find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig,
    evidence: LeakCriteria,
) -> DataFrame:
    texts = repartition_if_small(
        documents.select(
            document_key().alias("document"), sanitize_text().alias("text")
        )
    )
    idf, num_passages = _compute_corpus_idf(texts, retrieval)
    corpus = texts.select("text")
    splitter = partial(_iter_passage_buckets, retrieval)
    matches_df = texts.select(
        "document", lit(None).cast(LEAKS_TYPE).alias("leaks")
    ).limit(0)
    for block in _iter_item_blocks(benchmark, retrieval.block_bytes):
        items = BenchmarkIndex(block, 2 * retrieval.passage_terms, evidence)
        if empty_item_ids := [
            item_id
            for item_id, num_terms in zip(items.ids, items.counts)
            if not num_terms
        ]:
            logger.warning(
                "These benchmark items hold no term, so nothing can match them: %s",
                empty_item_ids,
            )
        space = fit_latent_space(
            corpus,
            items.queries,
            idf,
            retrieval.rank,
            retrieval.seed,
            splitter,
            num_passages,
        )
        block_results_df = map_texts(
            texts, _LeakSearcher(items, space, retrieval), f"leaks {LEAKS_TYPE}"
        )
        matches_df = matches_df.union(
            materialize(block_results_df.filter(size("leaks") > 0))
        )
    leaks = sort_array(array_distinct(flatten(collect_set("leaks"))))
    return materialize_lookup_table(
        matches_df.groupBy("document").agg(leaks.alias("leaks"))
    )


class _LeakSearcher:
    """Callable that computes the ``leaks`` column for a batch of texts against one block of benchmark items."""

    def __init__(
        self, items: BenchmarkIndex, space: LatentSpace, retrieval: RetrievalConfig
    ):
        self.items = items
        self.space = space
        self.retrieval = retrieval
        self.directions = space.project(items.queries)
        length_ratios = (items.queries != BLANK).sum(axis=1) / retrieval.passage_terms
        # Scale the thresholds, since even an exact copy scores lower if lengths differ or the projection is lossy.
        self.least_exact = retrieval.min_cosine * np.sqrt(
            np.minimum(length_ratios, 1 / length_ratios)
        )
        self.least = (self.least_exact * (self.directions**2).sum(axis=1)).astype(
            np.float32
        )
        self.cells, inverse = np.unique(
            _flat_term_indices(np.arange(len(length_ratios)), items.queries).ravel(),
            return_inverse=True,
        )
        self.cell_weights = np.bincount(
            inverse, normalized_tfidf_weights(items.queries, space.idf).ravel()
        ).astype(np.float32)

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        terms, counts = hash_terms(texts)
        offsets = ragged.offsets_from_lengths(counts).tolist()
        leaks_by_text = [{} for _ in counts]
        get_item = cache(self.items.__getitem__)
        for text_idx, item_idx in self.items.short_copies(terms, counts):
            leaks_by_text[text_idx][item_idx] = 1.0, "copy"
        for text_idx, start, item_idx in self.candidates(
            _split_corpus_passages(terms, counts, self.retrieval)
        ):
            item = get_item(item_idx)
            margin = math.ceil(SPAN_LENGTH_FACTOR * len(item.terms))
            end = min(
                start + self.retrieval.passage_terms + margin, offsets[text_idx + 1]
            )
            if leak := item.leak(
                terms[max(start - margin, offsets[text_idx]) : end].tolist()
            ):
                leaks_by_text[text_idx][item_idx] = max(
                    leak, leaks_by_text[text_idx].get(item_idx, leak)
                )
        return {
            "leaks": [
                [(self.items.ids[item_idx], *leak) for item_idx, leak in leaks.items()]
                for leaks in leaks_by_text
            ]
        }

    def candidates(self, passages: Passages) -> Iterator[list[int]]:
        """Yield the text index, passage start and item index of each pair that meets the latent similarity threshold.

        False positives grow with the number of items sharing the space. Such pairs have almost no terms in common, so
        they are filtered out by their exact (unprojected) TF-IDF cosine.
        """
        batch_size = max(
            1, COSINES_AT_ONCE // max(len(self.least), self.retrieval.rank)
        )
        for batch_start in range(
            0, len(passages.text) if len(self.least) else 0, batch_size
        ):
            buckets = passages.buckets[batch_start : batch_start + batch_size]
            similar_pairs = np.flatnonzero(
                self.space.project(buckets) @ self.directions.T >= self.least
            )
            for pair_start in range(0, len(similar_pairs), PAIRS_AT_ONCE):
                passage_idx, query_idx = np.divmod(
                    similar_pairs[pair_start : pair_start + PAIRS_AT_ONCE],
                    len(self.least),
                )
                is_candidate = (
                    self._exact_cosines(buckets[passage_idx], query_idx)
                    >= CHANCE_MATCH_SHARE * self.least_exact[query_idx]
                )
                passage_idx = batch_start + passage_idx[is_candidate]
                item_idx = self.items.query_items[query_idx[is_candidate]]
                yield from np.column_stack(
                    [passages.text[passage_idx], passages.start[passage_idx], item_idx]
                ).tolist()

    def _exact_cosines(
        self, buckets: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        flat_indices = _flat_term_indices(query_indices, buckets)
        positions = np.searchsorted(self.cells[:-1], flat_indices)
        weights = self.cell_weights[positions] * (self.cells[positions] == flat_indices)
        return np.einsum(
            "ij,ij->i", normalized_tfidf_weights(buckets, self.space.idf), weights
        )


def _flat_term_indices(query_indices: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return each term's index in the flattened query-by-bucket matrix."""
    return query_indices[:, None] * (BLANK + 1) + buckets


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items = items.distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0)
        / block_bytes
    )
    for block_idx in range(num_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_idx
        ).toArrow()
        yield block.sort_by([(name, "ascending") for name in items.columns])


def _split_corpus_passages(
    terms: np.ndarray, counts: np.ndarray, retrieval: RetrievalConfig
) -> Passages:
    return Passages.of(
        terms, counts, retrieval.passage_terms, retrieval.passage_terms // 2
    )


def _compute_corpus_idf(
    texts: DataFrame, retrieval: RetrievalConfig
) -> tuple[np.ndarray, int]:
    """Return the IDF of each bucket over all passages, and the passage count."""

    def count_doc_freqs(batches: Iterator[pa.Array]) -> np.ndarray:
        doc_freqs = np.zeros(BUCKETS + 1, np.int64)
        num_passages = 0
        for batch in batches:
            buckets = _split_corpus_passages(*hash_terms(batch), retrieval).buckets
            np.add.at(doc_freqs, buckets[count_prior_occurrences(buckets) == 0], 1)
            num_passages += len(buckets)
        return np.append(doc_freqs[:BLANK], num_passages)

    totals = sum_over_partitions(texts, count_doc_freqs, BUCKETS + 1)
    return compute_idf(totals[:-1], int(totals[-1])), int(totals[-1])


def _iter_passage_buckets(
    retrieval: RetrievalConfig, batches: Batches
) -> Iterator[np.ndarray]:
    return (
        _split_corpus_passages(*hash_terms(batch["text"]), retrieval).buckets
        for batch in slice_text_batches(batches)
    )

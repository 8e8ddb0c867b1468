"""The in-memory benchmark index used by each task: flat term arrays and query passages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm import ragged
from pressgauge.llm.decontamination.evidence import LeakCriteria, BenchmarkItem
from pressgauge.llm.decontamination.passages import Passages, hash_terms
from pressgauge.llm.words import combine


class BenchmarkIndex:
    """A block of benchmark items and their ``queries``, stored as rows of term buckets. Short items have no query."""

    def __init__(self, items: pa.Table, query_length: int, criteria: LeakCriteria):
        questions, answers = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("text", "answer")
        )
        self.ids = items["item_id"].to_pylist()
        self._evidence = criteria
        self._terms, self.counts = hash_terms(
            pc.binary_join_element_wise(questions, answers, " ")
        )
        self._edges = ragged.offsets_from_lengths(self.counts)
        self._asked = hash_terms(questions)[1]
        passages = Passages.of(self._terms, self.counts, query_length, query_length)
        is_long = self.counts[passages.text] >= criteria.min_terms
        self.queries = passages.buckets[is_long]
        self.query_items = passages.text[is_long]

    def __getitem__(self, number: int) -> BenchmarkItem:
        terms = self._terms[self._edges[number] : self._edges[number + 1]].tolist()
        return BenchmarkItem(
            terms[: self._asked[number]], terms[self._asked[number] :], self._evidence
        )

    def short_copies(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the text index and item index for every exact match of a short item in the given texts."""
        offsets = ragged.offsets_from_lengths(counts)
        for length in range(1, self._evidence.min_terms):
            if not len(item_indices := np.flatnonzero(self.counts == length)):
                continue
            item_hashes = _hash_ngrams(self._terms, self._edges[item_indices], length)
            item_indices = item_indices[np.argsort(item_hashes)]
            item_hashes = np.sort(item_hashes)
            ngram_counts = np.maximum(counts - length + 1, 0)
            ngram_counts = (
                ngram_counts
                if length >= self._evidence.min_phrase_terms
                else ngram_counts * (ngram_counts == 1)
            )
            hashes = _hash_ngrams(
                terms, ragged.concat_ranges(offsets[:-1], ngram_counts), length
            )
            start = np.searchsorted(item_hashes, hashes)
            end = np.searchsorted(item_hashes, hashes, side="right")
            text_indices = np.repeat(ragged.owners(ngram_counts), end - start)
            matched_items = item_indices[ragged.concat_ranges(start, end - start)]
            yield from zip(text_indices.tolist(), matched_items.tolist())


def _hash_ngrams(terms: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        hashes = combine(hashes, terms[starts + offset])
    return hashes

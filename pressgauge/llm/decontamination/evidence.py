"""Exact checks that verify whether a document span leaks a benchmark item."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for each leak type. ``overlap`` is the longest common subsequence as a fraction of the item's terms.

    - ``paraphrase``: an overlap of at least ``min_overlap``, which includes full copies;
    - ``answer``: the item's answer verbatim, with an overlap of at least ``min_answer_overlap``. If an item has no
      explicit answer, its last ``closing_terms`` terms are used instead;
    - ``quote``: ``quote_terms`` consecutive terms of the item.

    Items with fewer than ``min_terms`` terms are too short for these checks and only match as an exact ``copy``. Items
    with fewer than ``min_phrase_terms`` terms occur by chance in any prose, so they must match the entire document.
    """

    min_overlap: float = 0.7
    min_answer_overlap: float = 0.5
    closing_terms: int = 8
    quote_terms: int = 13
    min_terms: int = 5
    min_phrase_terms: int = 3


class BenchmarkItem:
    """A benchmark item, preprocessed for comparison against many text spans."""

    def __init__(
        self, question: Sequence[int], answer: Sequence[int], criteria: LeakCriteria
    ):
        self.terms = [*question, *answer]
        self._evidence = criteria
        self._answer = tuple(answer or question[-criteria.closing_terms :])
        self._places: dict[int, int] = {}
        for position, term in enumerate(self.terms):
            self._places[term] = self._places.get(term, 0) | 1 << position

    def overlap(self, span: Sequence[int]) -> float:
        """Compute the overlap with bit-parallel LCS (Crochemore et al., 2001). Each zero bit is one matched term."""
        unmatched = full_mask = (1 << len(self.terms)) - 1
        for term_mask in filter(None, map(self._places.get, span)):
            matches = unmatched & term_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return (len(self.terms) - unmatched.bit_count()) / len(self.terms)

    def leak(self, span: Sequence[int]) -> tuple[float, str] | None:
        """Return the overlap and the first leak type that the span matches, or ``None``."""
        criteria = self._evidence
        overlap = self.overlap(span)
        if overlap >= criteria.min_overlap:
            return overlap, "paraphrase"
        if overlap >= criteria.min_answer_overlap and self._answer in _ngram_set(
            span, len(self._answer)
        ):
            return overlap, "answer"
        n = criteria.quote_terms
        if overlap >= n / len(self.terms) and _ngram_set(self.terms, n) & _ngram_set(
            span, n
        ):
            return overlap, "quote"
        return None


def _ngram_set(terms: Sequence[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(n))))

"""Hierarchical softmax with three levels: family, class within the family, and word within the class.

Each level is a softmax over a few dozen siblings (Goodman, 2001), so exact normalisation costs a fraction of a full
softmax over the vocabulary.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial

from pressgauge.llm import ragged

# Number of scores per matrix product, chosen so that the result fits in the CPU cache.
SCORING_BATCH_CELLS = 1 << 15
# Coefficients of a polynomial approximation of 2 ** x on [-0.5, 0.5], highest degree first.
EXP2_COEFFICIENTS = (
    Chebyshev.interpolate(np.exp2, 4, [-0.5, 0.5]).convert(kind=Polynomial).coef[::-1]
)
_EXP2_MONIC_COEFFICIENTS = tuple(np.float32(EXP2_COEFFICIENTS / EXP2_COEFFICIENTS[0]))
# Adding ROUNDING to a float32 rounds it to an integer n and leaves the biased exponent of 2 ** n in the low bits.
ROUNDING = np.float32(1.5 * 2**23 + 127)
MANTISSA_BITS = 23


@dataclass(frozen=True)
class SoftmaxLevel:
    """One level of the hierarchical softmax.

    ``mass`` holds each node's smoothed count and ``parents`` its parent index. Nodes between consecutive ``edges``
    share a parent. The level's output embeddings start at row ``first_row`` of the weight matrix.
    """

    mass: np.ndarray
    edges: np.ndarray
    parents: np.ndarray
    first_row: int

    def by_parent(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``nodes`` by parent, and the node count per parent."""
        parents = self.parents[nodes]
        return np.argsort(parents, kind="stable"), np.bincount(
            parents, minlength=len(self.edges) - 1
        )

    def draw(
        self, parents: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``n_samples`` children of each parent, weighted by their smoothed counts."""
        cumulative = ragged.offsets_from_lengths(self.mass)
        low = cumulative[self.edges[:-1]][parents, None]
        high = cumulative[self.edges[1:]][parents, None]
        draws = low + (rng.random((len(parents), n_samples)) * (high - low)).astype(
            np.int64
        )
        return np.searchsorted(cumulative[1:], draws, side="right")

    def log2_probabilities(
        self, weights: np.ndarray, predicted: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return each node's log2 probability among its siblings, with priors weighted by ``2 ** score``.

        ``predicted`` has one vector per node. Consecutive nodes with the same parent are batched into shared matrix
        products.
        """
        outputs = weights[self.first_row :]
        parents = self.parents[nodes]
        normalisers = np.empty(len(nodes))
        bounds = [0, *(np.flatnonzero(np.diff(parents)) + 1).tolist(), len(nodes)]
        for parent, start, end in zip(
            parents[bounds[:-1]].tolist(), bounds, bounds[1:]
        ):
            siblings = slice(*self.edges[parent : parent + 2].tolist())
            embeddings = outputs[siblings]
            priors = self.shares[siblings]
            batch_size = max(1, SCORING_BATCH_CELLS // len(priors))
            for batch in (
                slice(offset, min(offset + batch_size, end))
                for offset in range(start, end, batch_size)
            ):
                normalisers[batch] = weighted_exp2_sum(
                    priors, embeddings @ predicted[batch].T
                )
        return np.einsum("ij,ij->i", predicted, outputs.take(nodes, 0)) + np.log2(
            self.shares[nodes] / normalisers
        )

    @cached_property
    def shares(self) -> np.ndarray:
        return (self.mass / self.mass.sum()).astype(np.float32)


def weighted_exp2_sum(weights: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    """Approximate ``weights @ 2 ** exponents`` to a relative error of 4e-6, for float32 exponents in [-120, 120].

    Uses a polynomial because on many CPUs NumPy vectorises basic arithmetic but not exponentials. Overwrites
    ``exponents`` in place.
    """
    rounded = exponents + ROUNDING
    powers = rounded - ROUNDING
    exponents -= powers
    np.add(exponents, _EXP2_MONIC_COEFFICIENTS[1], out=powers)
    for coefficient in _EXP2_MONIC_COEFFICIENTS[2:]:
        powers *= exponents
        powers += coefficient
    bits = rounded.view(np.int32)
    bits <<= MANTISSA_BITS
    powers *= rounded
    return (weights * float(EXP2_COEFFICIENTS[0])) @ powers


def build_softmax_levels(
    smoothed_counts: np.ndarray, first_row: int
) -> tuple[SoftmaxLevel, ...]:
    """Build the word, class and family levels.

    Classes have equal sums of square-root counts, so frequent words fall into small classes that are cheap to score.
    """
    cumulative_sqrt = np.cumsum(np.sqrt(smoothed_counts))
    thresholds = np.linspace(
        0,
        cumulative_sqrt[-1],
        math.ceil(len(smoothed_counts) ** (2 / 3) / 4),
        endpoint=False,
    )
    class_starts = np.unique(np.searchsorted(cumulative_sqrt, thresholds))
    levels = []
    for starts in (
        class_starts,
        np.arange(0, len(class_starts), math.ceil(len(class_starts) ** 0.5)),
        [0],
    ):
        edges = np.append(starts, len(smoothed_counts))
        parents = ragged.owners(np.diff(edges)).astype(np.min_scalar_type(len(starts)))
        levels.append(SoftmaxLevel(smoothed_counts, edges, parents, first_row))
        smoothed_counts, first_row = np.add.reduceat(
            smoothed_counts, starts
        ), first_row + len(smoothed_counts)
    return tuple(levels)

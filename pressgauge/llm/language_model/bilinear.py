"""Log-bilinear next-word model, trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

Each context word's embedding is multiplied by a position-specific matrix, and the results are summed into a predicted
vector. Its dot product with a word's output embedding shifts that word's log-odds. The word's class and family also
have output embeddings, and each of the three is contrasted with noise sampled from its own siblings.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from pressgauge.llm import ragged
from pressgauge.llm.boosting import sigmoid
from pressgauge.llm.language_model.levels import SoftmaxLevel, build_softmax_levels

# End-of-text token, also used to pad contexts at the start of a text.
END_WORD_ID = 0
# Examples in a group have the same class and share NOISE_SAMPLES noise samples per level.
GROUP_EXAMPLES = 16
NOISE_SAMPLES = 5
BATCH_GROUPS = 128
# AdaGrad learning rate and initial accumulator value. The latter keeps updates small for rare words.
RATE, FIRST_SQUARE = 0.1, 0.1
SCORING_BATCH_TOKENS = 1 << 12
# Scores up to this value can be exponentiated without overflowing float32.
MAX_SCORE = 60


def build_contexts(
    words: np.ndarray, text_lengths: np.ndarray, context_size: int
) -> np.ndarray:
    """Return the ``context_size`` words preceding each word within its own text, nearest first."""
    positions = ragged.concat_ranges(0, text_lengths)
    return np.column_stack(
        [
            np.where(positions >= lag, np.roll(words, lag), END_WORD_ID)
            for lag in range(1, context_size + 1)
        ]
    )


class Batch(NamedTuple):
    """A training mini-batch of row indices into the weight matrix, arranged by group.

    ``contexts`` and the target ``words`` are per example. ``shared`` holds each group's target class and family,
    followed by its noise samples. ``present`` is false for padding.
    """

    contexts: np.ndarray
    words: np.ndarray
    shared: np.ndarray
    present: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with all parameters in a single matrix.

    ``weights`` stacks the input embeddings, the output embeddings of all ``levels``, and the position matrices. The
    last component of a predicted vector is always 1, so the last component of an output embedding is its bias.
    """

    levels: tuple[SoftmaxLevel, ...]
    context: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, smoothed_counts: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Create a model that predicts the unigram distribution of ``smoothed_counts`` for every context."""
        levels = build_softmax_levels(smoothed_counts, first_row=len(smoothed_counts))
        inputs = 0.1 * np.random.default_rng(seed).standard_normal(
            (len(smoothed_counts), width), np.float32
        )
        outputs = np.zeros(
            (sum(len(level.mass) for level in levels), width), np.float32
        )
        position_matrices = [
            np.eye(width, dtype=np.float32) / lag for lag in range(1, context + 1)
        ]
        return cls(levels, context, np.vstack([inputs, outputs, *position_matrices]))

    def log_probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, normalised at every level using batched matrix products."""
        outputs = self.weights[self.levels[0].first_row : -len(self._positions)]
        max_output_norm = np.einsum("ij,ij->i", outputs, outputs).max() ** 0.5
        log_probs = np.empty(len(words))
        # A family is a contiguous range of classes, so a single sort groups the words by parent at every level.
        order, _ = self.levels[0].by_parent(words)
        for indices in (
            order[start : start + SCORING_BATCH_TOKENS]
            for start in range(0, len(words), SCORING_BATCH_TOKENS)
        ):
            nodes = words[indices]
            predicted = self._predicted(self.weights.take(contexts.take(indices, 0), 0))
            score_bounds = (
                np.einsum("ij,ij->i", predicted, predicted) ** 0.5 * max_output_norm
            )
            predicted *= (1 / math.log(2) / np.maximum(score_bounds / MAX_SCORE, 1))[
                :, None
            ]
            log2_probs = np.zeros(len(indices))
            for level in self.levels:
                log2_probs += level.log2_probabilities(self.weights, predicted, nodes)
                nodes = level.parents[nodes]
            log_probs[indices] = log2_probs * math.log(2)
        return np.minimum(log_probs, 0)

    def trained(
        self,
        chunks: Iterable[tuple[np.ndarray, np.ndarray]],
        embedding_rows: np.ndarray,
        seed: int,
    ) -> "LogBilinear":
        """Return a copy of the model trained for one pass over ``chunks`` of ``(word IDs, text lengths)``.

        Word ``i`` uses the embeddings at ``embedding_rows[i]``.
        """
        rng = np.random.default_rng(seed)
        model = replace(self, weights=self.weights.copy())
        accumulators = np.full(len(self.weights), FIRST_SQUARE, np.float32)
        scratch = np.empty(len(self.weights), np.intp)
        for words, text_lengths in chunks:
            for batch in self._batches(words, text_lengths, embedding_rows, rng):
                updated_rows, gradients = _sum_by_row(*model.gradient(batch), scratch)
                accumulated = (
                    accumulators[updated_rows]
                    + np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
                )
                accumulators[updated_rows] = accumulated
                gradients *= (-RATE / np.sqrt(accumulated))[:, None]
                gradients += model.weights.take(updated_rows, 0)
                _as_row_view(model.weights).put(updated_rows, _as_row_view(gradients))
        return model

    def untied(self, embedding_rows: np.ndarray) -> "LogBilinear":
        """Return a model in which word ``i`` has its own copy of the embeddings at ``embedding_rows[i]``."""
        vocab_size = len(embedding_rows)
        return replace(
            self,
            weights=self.weights[
                np.r_[
                    embedding_rows,
                    vocab_size + embedding_rows,
                    2 * vocab_size : len(self.weights),
                ]
            ],
        )

    def gradient(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the NCE loss as weight row indices (which may repeat) and their gradients."""
        inputs, targets, shared = (self.weights.take(rows, 0) for rows in batch[:3])
        width = targets.shape[-1]
        predicted = self._predicted(inputs).reshape(targets.shape)
        target_error = (
            sigmoid(
                np.einsum("gij,gij->gi", predicted, targets) - math.log(NOISE_SAMPLES)
            )
            - 1
        ) * batch.present
        shared_error = sigmoid(predicted @ shared.mT - math.log(NOISE_SAMPLES))
        shared_error[..., : len(self.levels) - 1] -= 1
        shared_error[~batch.present] = 0

        grad_predicted = (
            target_error[..., None] * targets + shared_error @ shared
        ).reshape(-1, width)
        grad_predicted[:, -1] = 0
        position_rows = np.arange(
            len(self.weights) - len(self._positions), len(self.weights)
        )
        parts = *batch[:3], position_rows
        rows = np.concatenate(parts, axis=None)
        gradients = np.empty((len(rows), width), targets.dtype)
        grad_inputs, grad_targets, grad_shared, grad_positions, _ = np.split(
            gradients, np.cumsum([part.size for part in parts])
        )
        np.matmul(
            grad_predicted,
            self._positions.T.copy(),
            out=grad_inputs.reshape(len(grad_predicted), -1),
        )
        np.multiply(
            target_error[..., None], predicted, out=grad_targets.reshape(targets.shape)
        )
        np.matmul(shared_error.mT, predicted, out=grad_shared.reshape(shared.shape))
        np.matmul(
            grad_predicted.T,
            inputs.reshape(len(grad_predicted), -1),
            out=grad_positions.T,
        )
        return rows, gradients

    @property
    def _positions(self) -> np.ndarray:
        return self.weights[-self.context * self.weights.shape[1] :]

    def _predicted(self, inputs: np.ndarray) -> np.ndarray:
        predicted = inputs.reshape(-1, len(self._positions)) @ self._positions
        predicted[:, -1] = 1
        return predicted

    def _batches(
        self,
        words: np.ndarray,
        text_lengths: np.ndarray,
        embedding_rows: np.ndarray,
        rng: np.random.Generator,
    ) -> Iterator[Batch]:
        word_level, *upper_levels = self.levels
        order, class_sizes = word_level.by_parent(words)
        group_counts = -(-class_sizes // GROUP_EXAMPLES)
        word_rows = embedding_rows[words]
        # Examples are accessed in random order, so store each one contiguously for memory locality.
        ngrams = np.column_stack(
            [
                word_level.first_row + word_rows,
                build_contexts(word_rows, text_lengths, self.context),
            ]
        )
        examples = np.full((group_counts.sum(), GROUP_EXAMPLES), -1)
        examples.ravel()[
            ragged.concat_ranges(
                ragged.offsets_from_lengths(group_counts)[:-1] * GROUP_EXAMPLES,
                class_sizes,
            )
        ] = order

        nodes = ragged.owners(group_counts)
        targets = []
        noise = [
            word_level.first_row
            + embedding_rows[word_level.draw(nodes, NOISE_SAMPLES, rng)]
        ]
        for level in upper_levels:
            targets.append(level.first_row + nodes)
            nodes = level.parents[nodes].astype(np.intp)
            noise.append(level.first_row + level.draw(nodes, NOISE_SAMPLES, rng))
        shared = np.column_stack([*targets, *noise])
        for group_ids in np.array_split(
            rng.permutation(len(shared)), -(-len(shared) // BATCH_GROUPS)
        ):
            batch_ngrams = ngrams.take(indices := examples[group_ids], 0)
            yield Batch(
                batch_ngrams[..., 1:].astype(np.intp),
                batch_ngrams[..., 0].astype(np.intp),
                shared[group_ids],
                indices >= 0,
            )


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the sum of ``values`` for each.

    ``scratch`` is a buffer with one slot per possible row index, used to avoid a sort.
    """
    scratch[rows] = np.arange(len(rows))
    distinct_rows = rows[scratch[rows] == np.arange(len(rows))]
    scratch[distinct_rows] = np.arange(len(distinct_rows))
    # View float pairs as complex numbers to add two values per operation.
    values = values if values.shape[1] % 2 else values.view(np.complex64)
    sums = np.zeros((len(distinct_rows), values.shape[1]), values.dtype)
    np.add.at(
        sums.ravel(),
        np.arange(sums.size).reshape(sums.shape).take(scratch[rows], 0).ravel(),
        values.ravel(),
    )
    return distinct_rows, sums.view(np.float32)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, so NumPy copies each row in a single operation."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()

"""Histogram-based gradient-boosted trees with log loss, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 128
# L2 penalty on leaf values, and the minimum Hessian sum required in each child of a split.
RIDGE, MIN_CURVATURE = 1.0, 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, in level order: node ``i`` has children ``2i+1``, ``2i+2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict log odds, traversing each tree level by level, vectorized over all rows."""
        flat_values = matrix.astype(np.float32).ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        num_internal_nodes = self.features.shape[1]
        scores = np.full(len(matrix), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(matrix), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat_values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - num_internal_nodes]
        return scores


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, rounds: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit 0/1 labels by Newton boosting, without row subsampling. Empty input yields a model that predicts even odds."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    rounds = rounds if len(labels) else 0
    split_shape = (rounds, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape, np.float32),
        np.zeros((rounds, 2**depth)),
    )
    if not rounds:
        return model

    columns = matrix.astype(np.float32).T
    edges = np.array([_compute_bin_edges(column) for column in columns])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8
    )
    row_indices = np.arange(len(labels))
    log_odds = np.full(len(labels), prior)
    sparse_bins = _Cells.of(binned)
    for tree in range(rounds):
        probability = sigmoid(log_odds)
        residual = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                sparse_bins.histograms(residual, hessian, node, width)
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        newton_step = np.bincount(node, residual, 2**depth) / (
            np.bincount(node, hessian, 2**depth) + RIDGE
        )
        model.leaves[tree] = rate * newton_step
        log_odds += model.leaves[tree, node]
    return model


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``NUM_BINS`` bins, midway between observed values. The last edge is always infinite."""
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.float32(np.inf))
    if len(midpoints) > NUM_BINS:
        quantiles = np.quantile(
            column, np.arange(1, NUM_BINS + 1) / NUM_BINS, method="lower"
        )
        midpoints = midpoints[np.searchsorted(values, quantiles)]
    return np.pad(midpoints, (0, NUM_BINS - len(midpoints)), mode="edge")


@dataclass(frozen=True)
class _Cells:
    """Sparse binned features: each feature's most frequent bin (``usual``), and the ``rows`` in other ``bins``.

    Most features are sparse flags. The most frequent bin's sums are derived by subtraction, so its rows are skipped.
    """

    usual: list[int]
    rows: list[np.ndarray]
    bins: list[np.ndarray]

    @classmethod
    def of(cls, binned: np.ndarray) -> "_Cells":
        mode_bins = [np.bincount(bins).argmax() for bins in binned]
        rows = [
            np.flatnonzero(bins != mode_bin)
            for bins, mode_bin in zip(binned, mode_bins)
        ]
        return cls(
            mode_bins, rows, [bins[indices] for bins, indices in zip(binned, rows)]
        )

    def histograms(
        self, residual: np.ndarray, hessian: np.ndarray, node: np.ndarray, width: int
    ) -> np.ndarray:
        """Sum the residuals and Hessians by node, feature and bin."""
        # Pack residual and Hessian into one complex number to sum both in a single pass.
        stats = residual + 1j * hessian
        node_offsets = node * NUM_BINS
        sums = np.zeros((len(self.usual), width, NUM_BINS), complex)
        totals = np.zeros(width, complex)
        np.add.at(totals, node, stats)
        for feature_sums, mode_bin, rows, bins in zip(
            sums, self.usual, self.rows, self.bins
        ):
            np.add.at(
                feature_sums.ravel(), node_offsets.take(rows) + bins, stats.take(rows)
            )
            feature_sums[:, mode_bin] = totals - feature_sums.sum(axis=1)
        return np.stack([sums.real, sums.imag]).swapaxes(1, 2)


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left bin per node in a level. All bins go left if no split has positive gain."""
    width = histograms.shape[1]
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + RIDGE) for sums in (left, right, parent)
    )
    is_valid = np.minimum(left[1], right[1]) >= MIN_CURVATURE
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        width, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, NUM_BINS - 1)

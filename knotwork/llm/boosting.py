"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Prediction therefore takes a few vectorized
comparisons and one lookup per tree, which is fast in NumPy. Inputs have shape `(n_features, n_examples)`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NUM_BINS = 24
LEAF_L2_PENALTY = 1.0
SPLIT_TYPE = pa.struct({"feature": pa.int64(), "threshold": pa.float64()})
TREE_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "questions": pa.list_(SPLIT_TYPE),
        "values": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Each tree picks splits on about `rows_per_tree` examples, sampled in proportion to |residual|."""

    trees: int = 80
    depth: int = 6
    learning_rate: float = 0.3
    rows_per_tree: int = 4000
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each stored as its `(feature, threshold)` splits and its leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "BoostedTrees":
        """Fit with Newton steps on the logistic loss. Empty input yields no trees, so every logit is 0."""
        if not len(labels):
            return cls([])
        rng = np.random.default_rng(config.seed)
        thresholds = np.quantile(
            features, np.arange(NUM_BINS - 1) / (NUM_BINS - 1), axis=1, method="lower"
        ).T
        binned = np.array(list(map(np.searchsorted, thresholds, features)), np.uint8)
        trees, logits = [], np.zeros(len(labels))
        for _ in range(config.trees):
            probs = (1 + np.tanh(logits / 2)) / 2
            residuals, hessians = labels - probs, probs * (1 - probs)
            sampling_probs = np.minimum(
                np.abs(residuals) * config.rows_per_tree / np.abs(residuals).sum(), 1
            )
            sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            weighted_stats = (
                stat[sample_indices] / sampling_probs[sample_indices]
                for stat in (residuals, hessians)
            )
            bin_splits = _find_best_splits(
                binned[:, sample_indices], *weighted_stats, config.depth
            )
            splits = [
                (feature, thresholds[feature, last_bin])
                for feature, last_bin in bin_splits
            ]
            leaf_indices = _compute_leaf_indices(splits, features)
            residual_sums, hessian_sums = (
                np.bincount(leaf_indices, stat, 2**config.depth)
                for stat in (residuals, hessians)
            )
            leaf_values = (
                config.learning_rate * residual_sums / (hessian_sums + LEAF_L2_PENALTY)
            )
            logits += leaf_values[leaf_indices]
            trees.append((splits, leaf_values))
        return cls(trees)

    def table(self) -> pa.Table:
        """Serialize the model to an Arrow table with one `TREE_SCHEMA` row per tree."""
        rows = [
            (tree_index, splits, leaf_values)
            for tree_index, (splits, leaf_values) in enumerate(self.trees)
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(TREE_SCHEMA)))

    @classmethod
    def from_table(cls, table: pa.Table) -> "BoostedTrees":
        rows = table.sort_by("tree").to_pylist()
        return cls(
            [
                (
                    [tuple(split.values()) for split in row["questions"]],
                    np.array(row["values"]),
                )
                for row in rows
            ]
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1])
        for splits, leaf_values in self.trees:
            total += leaf_values.take(_compute_leaf_indices(splits, features))
        return total


def _compute_leaf_indices(
    splits: list[tuple[int, float]], features: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in splits:
        leaf_indices += leaf_indices + (features[feature] > threshold)
    return leaf_indices


def _find_best_splits(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """For each level, find the `(feature, last left bin)` split that maximizes the total gain across leaves."""
    n_features, n_rows = binned.shape
    flat_bins = np.arange(n_features)[:, None] * NUM_BINS + binned
    weights = [np.tile(stat, n_features) for stat in (residuals, hessians)]
    splits = []
    leaf_indices = np.zeros(n_rows, np.int64)
    for level in range(depth):
        shape = (2**level, n_features, NUM_BINS)
        keys = (flat_bins + leaf_indices * (n_features * NUM_BINS)).ravel()
        residual_sums, hessian_sums = (
            np.bincount(keys, stat, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for stat in weights
        )
        left_gain = residual_sums**2 / (hessian_sums + LEAF_L2_PENALTY)
        right_gain = (residual_sums[..., -1:] - residual_sums) ** 2 / (
            hessian_sums[..., -1:] - hessian_sums + LEAF_L2_PENALTY
        )
        feature, last_bin = divmod(
            int((left_gain + right_gain).sum(axis=0)[:, :-1].argmax()), NUM_BINS - 1
        )
        splits.append((feature, last_bin))
        leaf_indices = 2 * leaf_indices + (binned[feature] > last_bin)
    return splits

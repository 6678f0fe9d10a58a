"""A random forest that trains all its trees together in a few passes over the products."""

import math

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.models.blocks import Block
from shelfwise.models.trees import ROOT, Bins, Gini, Trees, random_bits
from shelfwise.operators.batches import Rows, with_batch_columns
from shelfwise.operators.sampling import Labelled
from shelfwise.sources.schemas import probability_fields
from shelfwise.vocabulary import FEATURES

BINS_PER_SEGMENT = 8
_RANDOM_BITS = 12


class _BootstrapGini(Gini):
    """Gini criterion with Poisson(1) row weights per tree, to bootstrap without a shuffle."""

    def __init__(self, n_segments: int, seed: int):
        super().__init__(np.ones(n_segments))
        self.seed = seed
        poisson_cdf = np.cumsum(
            [math.exp(-1) / math.factorial(count) for count in range(12)]
        )
        quantile_levels = (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
        self.count_of_draw = np.searchsorted(poisson_cdf, quantile_levels).astype(float)

    def addends(self, block: Block, tree: int) -> tuple[np.ndarray, list[tuple]]:
        """Return the row indices in the tree's bootstrap sample, with their labels and counts."""
        counts = self.count_of_draw.take(
            random_bits(block.keys, _RANDOM_BITS, self.seed, tree)
        )
        indices = np.flatnonzero(counts > 0)
        return indices, [(block.labels.take(indices), counts.take(indices))]


class Forest:
    """A fitted random forest, holding only the state needed for predictions and importances."""

    def __init__(self, trees: Trees):
        self.bins = trees.bins
        self.splits = trees.splits
        self.gain = trees.gain
        self.n_segments = len(trees.sums)
        self.resample_sizes = trees.sums[..., ROOT].sum(0)
        probs = trees.sums / np.maximum(trees.sums.sum(0), 1)
        self.shares = np.ascontiguousarray(np.moveaxis(probs, 0, -1))

    def probabilities(self, batch: Rows) -> np.ndarray:
        """Return the leaf probabilities averaged over the trees, indexed by segment and row."""
        bins = self.bins.of(batch)
        total = np.zeros((batch.num_rows, self.n_segments))
        # Skip trees with an empty bootstrap sample, which can occur for very small tables.
        valid_trees = np.flatnonzero(self.resample_sizes)
        for tree in valid_trees:
            total += self.shares[tree].take(self.splits.leaves(tree, bins), 0)
        return (
            total / len(valid_trees)
            if len(valid_trees)
            else total + 1 / self.n_segments
        ).T

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability columns ``p0``, ``p1``, etc."""
        return with_batch_columns(
            df, probability_fields(self.n_segments), self.probabilities
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's normalised impurity decrease, averaged over trees with a split."""
        per_tree = [
            np.bincount(features, gains, len(FEATURES)) / gains.sum()
            for features, gains in zip(self.splits.feature, self.gain, strict=True)
            if gains.any()
        ]
        means = np.mean(per_tree or np.zeros((1, len(FEATURES))), 0)
        return dict(zip(FEATURES, means.tolist(), strict=True))


def fit_forest(
    train: Labelled,
    n_trees: int = 1_000,
    max_depth: int = 5,
    features_per_split: int = 3,
    seed: int = 1,
) -> Forest:
    """Fit each tree on its own bootstrap sample, using a random feature subset at each split."""
    criterion = _BootstrapGini(train.n_segments, seed)
    trees = Trees(Bins.fit(train, BINS_PER_SEGMENT), criterion, n_trees, max_depth)
    return Forest(trees.grow(train, features_per_split, seed))

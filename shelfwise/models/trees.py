"""Growing many decision trees together, one level per pass over the products.

Features are cut into bins at quantiles. For every node of the level, tasks add up histograms over
these bins, and the best split is read from the summed histograms. The single tree, the forest and
boosting differ only in what a row adds to a histogram and in how a node is scored.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.functions.numeric import seeded_hash
from shelfwise.models.blocks import Block, CachedBlocks
from shelfwise.operators.batches import Rows, as_matrix
from shelfwise.operators.sampling import Labelled
from shelfwise.vocabulary import FEATURES

ROOT = 1
# The cut of a node that doesn't split. It sends every row left, to a copy of the node.
NO_CUT = np.iinfo(np.uint16).max
# The histograms of this many trees are summed and searched together, by one task.
TREES_PER_PART = 25


@dataclass(frozen=True)
class Bins:
    """Each feature's rising thresholds. Bin b holds the values up to threshold b."""

    thresholds: list[np.ndarray]

    @classmethod
    def fit(cls, train: Labelled, per_segment: int) -> "Bins":
        """Cut at quantiles of each segment, so that a small one is resolved as finely as any.

        All rows count. The quantile sketches are of bounded size, and are merged across tasks.
        """
        # One text literal is planned much faster than hundreds of numbers.
        shares = ",".join(str(step / per_segment) for step in range(per_segment))
        steps = F.split(F.lit(shares), ",").cast("array<double>")
        quantiles = (
            F.percentile_approx(
                F.col(name).cast("double"), steps, 8 * per_segment
            ).alias(name)
            for name in FEATURES
        )
        found = train.rows.groupBy("cluster").agg(*quantiles).toArrow()
        return cls(
            [np.unique(found[name].combine_chunks().flatten()) for name in FEATURES]
        )

    @property
    def count(self) -> int:
        """The most bins that any feature has."""
        return 1 + max(map(len, self.thresholds))

    def of(self, rows: Rows) -> np.ndarray:
        """Bin numbers, with shape (features, rows)."""
        values = as_matrix(rows, FEATURES)
        return np.array(list(map(np.searchsorted, self.thresholds, values)), np.uint16)


def binned_blocks(train: Labelled, bins: Bins, n_parts: int = 1) -> CachedBlocks:
    """Blocks with the rows' ``bins``, ``labels`` and random ``keys``."""

    def to_block(rows: pa.Table) -> Block:
        labels = rows["cluster"].to_numpy()
        keys = rows["key"].to_numpy().view(np.uint64)
        return SimpleNamespace(bins=bins.of(rows), labels=labels, keys=keys)

    rows = train.rows.select(
        *FEATURES, "cluster", seeded_hash("trees", "pdt_id").alias("key")
    )
    return CachedBlocks(rows, train.n_rows, to_block, n_parts)


def random_bits(keys: np.ndarray, n_bits: int, *seed: int) -> np.ndarray:
    """A number per row, by multiply-shift hashing; it is the same in every pass and every retry."""
    multiplier = np.random.SeedSequence(seed).generate_state(1, np.uint64)[
        0
    ] | np.uint64(1)
    return ((keys * multiplier) >> np.uint64(64 - n_bits)).view(np.int64)


class Criterion(Protocol):
    """What trees learn from, and what makes a good node."""

    n_sums: int

    def addends(self, block: Block, tree: int) -> tuple[np.ndarray, list[tuple]]:
        """The rows that ``tree`` learns from, and pairs of which sum they add to and how much."""

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """A node's score from its sums, on the first axis. A split must raise the total score."""


class Gini:
    """Counts rows per segment; a split's gain is its fall in weighted Gini impurity."""

    def __init__(self, segment_weights: np.ndarray):
        self.weights = segment_weights
        self.n_sums = len(segment_weights)

    def addends(self, block: Block, tree: int) -> tuple[np.ndarray, list[tuple]]:
        """Every row counts once."""
        return np.arange(len(block.labels)), [(block.labels, None)]

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """The node's weight times its purity."""
        weight = np.tensordot(self.weights, sums, 1)
        return np.tensordot(self.weights**2, sums * sums, 1) / np.maximum(
            weight, 1e-300
        )


@dataclass(frozen=True)
class Splits:
    """Arrays by tree and node. Node i sends bins up to ``cut`` to node 2i, others to 2i + 1."""

    feature: np.ndarray
    cut: np.ndarray

    def descend(
        self, tree: int, bins: np.ndarray, rows: np.ndarray, depth: int
    ) -> np.ndarray:
        """The node that each of ``rows`` reaches ``depth`` levels below the root."""
        starts = self.feature[tree].astype(np.intp) * bins.shape[1]
        cuts = self.cut[tree]
        node = np.full(len(rows), ROOT)
        for _ in range(depth):
            right = bins.take(starts.take(node) + rows) > cuts.take(node)
            node += node
            node += right
        return node

    def leaves(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """The node of the deepest level that each row reaches."""
        depth = self.cut.shape[1].bit_length() - 2
        return self.descend(tree, bins, np.arange(bins.shape[1]), depth)


@dataclass(frozen=True)
class Level:
    """The work on one level. ``candidates`` are the features to try, by tree, node and turn."""

    splits: Splits
    depth: int
    candidates: np.ndarray
    criterion: Criterion
    n_bins: int

    def histograms(self, block: Block, part: int = 0) -> np.ndarray:
        """Sums over a block, by tree of the part, turn, sum, node and bin."""
        n_trees, width, n_turns = self.candidates.shape
        trees = range(n_trees)[part * TREES_PER_PART : (part + 1) * TREES_PER_PART]
        shape = self.criterion.n_sums, width, self.n_bins
        result = np.zeros((len(trees), n_turns, math.prod(shape)), np.float32)
        for tree, turns in zip(trees, result, strict=True):
            rows, addends = self.criterion.addends(block, tree)
            node = self.splits.descend(tree, block.bins, rows, self.depth) - width
            cells = [
                ((which * width + node) * self.n_bins, amount)
                for which, amount in addends
            ]
            for histogram, features in zip(turns, self.candidates[tree].T, strict=True):
                starts = features.astype(np.intp) * block.bins.shape[1]
                bins = block.bins.take(starts.take(node) + rows)
                for first_cell, amount in cells:
                    histogram += np.bincount(first_cell + bins, amount, len(histogram))
        return result.reshape(len(trees), n_turns, *shape)

    def best_splits(self, histograms: np.ndarray) -> np.ndarray:
        """The best turn, its cut and gain, its left sums and all sums, each by tree and node."""
        left = np.ascontiguousarray(histograms.transpose(2, 0, 3, 1, 4), float).cumsum(
            -1
        )
        whole = left[..., -1:]
        merit = self.criterion.merit
        gains = (merit(left) + merit(whole - left) - merit(whole)).reshape(
            *left.shape[1:3], -1
        )
        turn, cut = np.divmod(gains.argmax(-1), self.n_bins)
        tree, node = np.indices(turn.shape)
        best = [turn, cut, gains.max(-1)]
        return np.concatenate(
            [best, left[:, tree, node, turn, cut], left[:, tree, node, turn, -1]]
        )


class Trees:
    """Trees that grow together: their ``splits``, each one's ``gain``, and each node's ``sums``.

    The sums are indexed by sum, tree and node.
    """

    def __init__(self, bins: Bins, criterion: Criterion, n_trees: int, max_depth: int):
        shape = n_trees, 2 ** (max_depth + 1)
        self.bins = bins
        self.criterion = criterion
        self.depth = 0
        self.max_depth = max_depth
        self.splits = Splits(
            np.zeros(shape, np.uint8), np.full(shape, NO_CUT, np.uint16)
        )
        self.gain = np.zeros(shape)
        self.sums = np.zeros((criterion.n_sums, *shape))

    def next_level(
        self, features_per_split: int = len(FEATURES), seed: int = 0
    ) -> Level:
        """The work that decides the next level, with a random choice of features for each node."""
        shape = len(self.gain), 2**self.depth, len(FEATURES)
        shuffled = np.random.default_rng([seed, self.depth]).random(shape).argsort()
        candidates = np.sort(shuffled[..., :features_per_split]).astype(np.uint8)
        return Level(
            self.splits, self.depth, candidates, self.criterion, self.bins.count
        )

    def split(self, level: Level, best: np.ndarray) -> None:
        """Adopt the level's ``best_splits`` where they gain something and the parent has split."""
        (turn, cut, gain), (left, whole) = best[:3], np.split(best[3:], 2)
        nodes = np.arange(2**self.depth, 2 ** (self.depth + 1))
        exists = (nodes == ROOT) | (self.splits.cut[:, nodes // 2] != NO_CUT)
        splitting = exists & (gain > 1e-9 * self.criterion.merit(whole))
        self.splits.feature[:, nodes] = level.candidates[
            *np.indices(turn.shape), turn.astype(int)
        ]
        self.splits.cut[:, nodes] = np.where(splitting, cut, NO_CUT)
        self.gain[:, nodes] = np.where(splitting, gain, 0)
        self.sums[..., nodes] = whole
        self.sums[..., 2 * nodes] = np.where(splitting, left, whole)
        self.sums[..., 2 * nodes + 1] = np.where(splitting, whole - left, 0)
        self.depth += 1

    def grow(
        self, train: Labelled, features_per_split: int = len(FEATURES), seed: int = 0
    ) -> Self:
        """Grow to full depth on ``train``, in one pass per level."""
        n_parts = math.ceil(len(self.gain) / TREES_PER_PART)
        with binned_blocks(train, self.bins, n_parts) as blocks:
            while train.n_rows and self.depth < self.max_depth:
                level = self.next_level(features_per_split, seed)
                best = blocks.totals(level.histograms, level.best_splits)
                self.split(level, np.concatenate(best, 1))
        return self

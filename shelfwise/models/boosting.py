"""Multiclass gradient boosting with second-order updates and regularised leaf values.

MLlib's boosted trees are binary and have no L1 penalty. This module uses the softmax objective of
Chen and Guestrin (2016): each round grows one tree per segment on a random subsample of the rows.
The out-of-bag (OOB) rows measure the round's improvement, so early stopping needs no holdout set.

Rounds are pipelined, so each costs one pass over the products instead of one per level. Every pass
starts a round and adds a level to all rounds in progress, using the gradients of the completed
ones. A round's last level and leaf values therefore always account for all earlier rounds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.models.blocks import Block
from shelfwise.models.trees import (
    Bins,
    Level,
    Splits,
    Trees,
    binned_blocks,
    random_bits,
)
from shelfwise.operators.batches import Rows, with_batch_columns
from shelfwise.operators.sampling import Labelled
from shelfwise.sources.schemas import probability_fields

L2_PENALTY = 1.0
# The Newton step overshoots for rare segments, so leaf values are clipped before shrinkage.
MAX_LEAF_STEP = 5.0
# Number of rounds in the early stopping window, and between checkpoints of the row scores.
ROUNDS_PER_CHECK = 4


@dataclass(frozen=True)
class _GradientCriterion:
    """Split criterion for one round. Expects blocks with per-row gradients and Hessians."""

    n_sums = 2

    number: int
    l1_penalty: float
    seed: int
    row_share: float

    def is_drawn(self, block: Block) -> np.ndarray:
        """Return a mask of the rows in this round's subsample."""
        return (
            random_bits(block.keys, 16, self.seed, self.number)
            >= (1 - self.row_share) * 2**16
        )

    def addends(self, block: Block, tree: int) -> tuple[np.ndarray, list[tuple]]:
        """Return sampled row indices with their gradients and Hessians for the tree's segment."""
        indices = np.flatnonzero(self.is_drawn(block))
        return indices, [
            (0, block.gradients[tree].take(indices)),
            (1, block.hessians[tree].take(indices)),
        ]

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf values that minimise the regularised second-order loss."""
        gradient, hessian = sums
        soft_thresholded = gradient - gradient.clip(-self.l1_penalty, self.l1_penalty)
        return -soft_thresholded / (hessian + L2_PENALTY)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the reduction in regularised loss at the node's optimal value."""
        return self.leaf_values(sums) ** 2 * (sums[1] + L2_PENALTY)


@dataclass(frozen=True)
class _BoostingRound:
    """One tree per segment, with each node's contribution to that segment's score."""

    criterion: _GradientCriterion
    splits: Splits
    values: np.ndarray

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return this round's score contributions, indexed by segment and row."""
        leaves = (
            self.splits.leaves(segment, bins) for segment in range(len(self.values))
        )
        return np.array(list(map(np.take, self.values, leaves)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(0))
    return exp_scores / exp_scores.sum(0)


def _compute_scores(
    priors: np.ndarray, unsaved: Sequence[_BoostingRound], block: Block
) -> np.ndarray:
    """Add the ``unsaved`` rounds to the block's saved scores, or to the priors if it has none."""
    base_scores = getattr(
        block, "scores", priors[:, None].repeat(block.bins.shape[1], 1)
    )
    return sum(
        (boosting_round.scores(block.bins) for boosting_round in unsaved), base_scores
    )


def _save_scores(
    priors: np.ndarray, unsaved: Sequence[_BoostingRound], block: Block
) -> Block:
    return SimpleNamespace(
        **vars(block) | {"scores": _compute_scores(priors, unsaved, block)}
    )


def _compute_block_stats(
    priors: np.ndarray,
    unsaved: Sequence[_BoostingRound],
    levels: Sequence[Level],
    block: Block,
) -> list[np.ndarray]:
    """Return the last round's OOB loss reduction and OOB row count, followed by the histograms."""
    scores = _compute_scores(priors, unsaved[:-1], block)
    one_hot = block.labels == np.arange(len(priors))[:, None]
    probs, oob_stats = _softmax(scores), np.zeros(2)
    for last_round in unsaved[-1:]:
        prev_probs = probs
        probs = _softmax(scores + last_round.scores(block.bins))
        oob_mask = one_hot & ~last_round.criterion.is_drawn(block)
        oob_stats += (
            np.log(probs[oob_mask] / prev_probs[oob_mask]).sum(),
            oob_mask.sum(),
        )
    gradient_block = SimpleNamespace(
        **vars(block), gradients=probs - one_hot, hessians=probs * (1 - probs)
    )
    return [oob_stats, *(level.histograms(gradient_block) for level in levels)]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: an initial score per segment and the boosting rounds added to it."""

    bins: Bins
    priors: np.ndarray
    rounds: list[_BoostingRound]

    def probabilities(self, batch: Rows) -> np.ndarray:
        """Return the softmax of the segment scores, indexed by segment and row."""
        return _softmax(
            _compute_scores(
                self.priors, self.rounds, SimpleNamespace(bins=self.bins.of(batch))
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the probability columns ``p0``, ``p1``, etc."""
        return with_batch_columns(
            df, probability_fields(len(self.priors)), self.probabilities
        )


def fit_boosted_trees(
    train: Labelled,
    max_rounds: int = 10_000,
    max_depth: int = 5,
    l1_penalty: float = 10.0,
    learning_rate: float = 0.3,
    min_progress: float = 1e-3,
    seed: int = 1,
    row_share: float = 0.5,
) -> BoostedTrees:
    """Fit boosted trees until rounds improve the mean OOB log loss by at most ``min_progress``."""
    priors = np.log(
        [train.sizes.get(segment, 0) + 0.5 for segment in range(train.n_segments)]
    )
    bins = Bins.fit(train, per_segment=16)
    rounds = []
    in_progress = []
    oob_history = []
    n_saved = 0
    with binned_blocks(train, bins) as blocks:
        while train.n_rows and len(rounds) < max_rounds:
            if (round_index := len(rounds) + len(in_progress)) < max_rounds:
                criterion = _GradientCriterion(round_index, l1_penalty, seed, row_share)
                in_progress.append(Trees(bins, criterion, train.n_segments, max_depth))
            levels = [trees.next_level() for trees in in_progress]
            oob_stats, *histograms = blocks.total(
                partial(_compute_block_stats, priors, rounds[n_saved:], levels)
            )
            oob_history.append(oob_stats)
            loss_reduction, n_oob = np.sum(oob_history[-ROUNDS_PER_CHECK:], 0)
            if (
                len(rounds) >= ROUNDS_PER_CHECK
                and loss_reduction <= min_progress * n_oob
            ):
                break
            for trees, level, sums in zip(in_progress, levels, histograms, strict=True):
                trees.split(level, level.best_splits(sums))
            if in_progress[0].depth == max_depth:
                completed = in_progress.pop(0)
                steps = completed.criterion.leaf_values(completed.sums).clip(
                    -MAX_LEAF_STEP, MAX_LEAF_STEP
                )
                rounds.append(
                    _BoostingRound(
                        completed.criterion, completed.splits, learning_rate * steps
                    )
                )
            if len(rounds) - n_saved > ROUNDS_PER_CHECK:
                blocks.update(partial(_save_scores, priors, rounds[n_saved:-1]))
                n_saved = len(rounds) - 1
    return BoostedTrees(bins, priors, rounds)

"""A shallow, class-balanced decision tree that can be read as rules and run as a SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import double_sql
from shelfwise.models.trees import NO_CUT, ROOT, Bins, Gini, Trees
from shelfwise.operators.sampling import Labelled
from shelfwise.vocabulary import FEATURES, N_SEGMENTS, probability_names

BINS_PER_SEGMENT = 512


class Node(NamedTuple):
    """A tree node. Node i routes rows with ``feature <= threshold`` to 2i, the rest to 2i + 1."""

    number: int
    feature: str | None
    threshold: float | None
    n_products: int
    shares: list[float]

    @property
    def predicted(self) -> int:
        """The segment with the highest weighted proportion."""
        return int(np.argmax(self.shares))

    @property
    def gini(self) -> float:
        """The weighted Gini impurity."""
        return 1 - sum(prob**2 for prob in self.shares)


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree, with its nodes in ascending order of node number."""

    nodes: list[Node]

    @property
    def n_segments(self) -> int:
        """The number of segment probabilities in a prediction."""
        return len(self.nodes[0].shares)

    def cut_to(self, depth: int) -> "DecisionTree":
        """Return the tree pruned to ``depth``, equivalent to refitting with that maximum depth."""
        upper_nodes = [node for node in self.nodes if node.number < 2**depth]
        new_leaves = [
            node for node in self.nodes if 2**depth <= node.number < 2 ** (depth + 1)
        ]
        return DecisionTree(
            upper_nodes
            + [node._replace(feature=None, threshold=None) for node in new_leaves]
        )

    def predict(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add each row's ``leaf`` and its weighted segment proportions as ``p0``, ``p1``, etc."""
        leaf_probs = {
            node.number: node.shares for node in self.nodes if node.feature is None
        }
        prob_cols = {}
        for segment, name in enumerate(probability_names(self.n_segments)):
            cases = (
                f"WHEN {leaf} THEN {double_sql(leaf_probs[leaf][segment])}"
                for leaf in leaf_probs
            )
            prob_cols[prefix + name] = F.expr(f"CASE leaf {' '.join(cases)} END")
        return df.withColumn("leaf", F.expr(self._leaf_sql(ROOT))).withColumns(
            prob_cols
        )

    def _leaf_sql(self, node_id: int) -> str:
        node = next(node for node in self.nodes if node.number == node_id)
        if node.feature is None:
            return str(node_id)
        left = self._leaf_sql(2 * node_id)
        right = self._leaf_sql(2 * node_id + 1)
        return f"IF({node.feature} <= {double_sql(node.threshold)}, {left}, {right})"


def fit_decision_tree(train: Labelled, max_depth: int = 3) -> DecisionTree:
    """Fit a decision tree that weights all segments equally, regardless of their size."""
    if not train.sizes:
        return DecisionTree([Node(ROOT, None, None, 0, [1 / N_SEGMENTS] * N_SEGMENTS)])
    weights = np.array(
        [1 / train.sizes.get(segment, np.inf) for segment in range(train.n_segments)]
    )
    bins = Bins.fit(train, BINS_PER_SEGMENT)
    tree = Trees(bins, Gini(weights), n_trees=1, max_depth=max_depth).grow(train)
    nodes, node_ids = [], [ROOT]
    for node_id in node_ids:
        feature = tree.splits.feature[0, node_id]
        split_bin = tree.splits.cut[0, node_id]
        rule = None, None
        if split_bin != NO_CUT:
            rule = FEATURES[feature], float(bins.thresholds[feature][split_bin])
            node_ids += [2 * node_id, 2 * node_id + 1]
        counts = tree.sums[:, 0, node_id]
        probs = counts * weights / (counts @ weights)
        nodes.append(Node(node_id, *rule, int(counts.sum()), probs.tolist()))
    return DecisionTree(nodes)

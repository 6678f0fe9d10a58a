"""Train/test split settings and hyperparameters for all six classifiers."""

from dataclasses import dataclass


@dataclass(frozen=True, kw_only=True)
class ModelSettings:
    """Configuration passed as ``settings`` to the classifier training jobs."""

    test_share: float = 0.2
    split_seed: int = 1

    n_neighbours: int = 5
    # Inverse L2 regularisation strength for logistic regression, often called C.
    inverse_penalty: float = 1.0
    tree_depth: int = 3

    forest_trees: int = 1_000
    forest_depth: int = 5
    forest_features_per_split: int = 3
    forest_seed: int = 1

    # Maximum rounds; boosting stops early if a round improves by less than ``boosting_min_progress``.
    boosting_rounds: int = 10_000
    boosting_depth: int = 5
    boosting_l1_penalty: float = 10.0
    boosting_learning_rate: float = 0.3
    boosting_min_progress: float = 1e-3
    boosting_row_share: float = 0.5
    boosting_seed: int = 1

    def __post_init__(self):
        if not (0 <= self.test_share < 1 and 0 < self.boosting_row_share < 1):
            raise ValueError(
                "test_share must be in [0, 1), and boosting_row_share in (0, 1)"
            )
        sizes = self.n_neighbours, self.forest_trees, self.forest_features_per_split
        depths = self.tree_depth, self.forest_depth, self.boosting_depth
        if min(*sizes, *depths, self.inverse_penalty) <= 0:
            raise ValueError("counts, depths and inverse_penalty must be positive")

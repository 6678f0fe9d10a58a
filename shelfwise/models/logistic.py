"""Class-balanced one-versus-rest logistic regression with an L2 penalty.

With nine features the Hessian is small, so Newton's method converges in about ten passes, shared
by all segments' models. MLlib would fit the models sequentially, with many more passes each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import linear_sql
from shelfwise.models.blocks import CachedBlocks
from shelfwise.operators.batches import as_matrix
from shelfwise.operators.sampling import Labelled
from shelfwise.vocabulary import FEATURES, N_SEGMENTS, probability_names

MAX_PASSES = 100
# Fitting stops when no model's objective can decrease by more than this fraction.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogisticModel:
    """The intercept, nine feature coefficients and objective value of each fitted cluster."""

    clusters: list[int]
    coefficients: list[list[float]]
    objectives: list[float]

    def predict(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Add the models' probabilities, normalised to sum to one, as ``p0``, ``p1``, etc.

        Normalisation is done in log space, so the outputs cannot all underflow for an outlier.
        """
        logits = {
            f"_z{cluster}": F.expr(linear_sql(FEATURES, intercept, slopes))
            for cluster, (intercept, *slopes) in zip(
                self.clusters, self.coefficients, strict=True
            )
        }
        log_probs = {
            z: F.expr(f"least({z}, 0) - log1p(exp(-abs({z})))") for z in logits
        }
        max_sql = f"greatest(NULL, {', '.join(logits)})"
        scaled_probs = {
            z: F.expr(f"IF({z} = {max_sql}, 1, exp({z} - {max_sql}))") for z in logits
        }
        total_sql = " + ".join(logits)
        prob_names = probability_names(max(N_SEGMENTS, 1 + max(self.clusters)))
        prob_cols = {
            prefix
            + name: F.expr(
                f"_z{cluster} / ({total_sql})" if cluster in self.clusters else "0D"
            )
            for cluster, name in enumerate(prob_names)
        }
        scored_df = (
            rows.withColumns(logits).withColumns(log_probs).withColumns(scaled_probs)
        )
        return scored_df.withColumns(prob_cols).drop(*logits)


def _to_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    inputs = np.vstack([np.ones(rows.num_rows), as_matrix(rows, FEATURES)])
    return inputs, rows["cluster"].to_numpy()


def _loss_terms(
    block: tuple, cluster: int, positive_rate: float, coefficients: np.ndarray
) -> np.ndarray:
    """Return one model's weighted log loss, gradient and Hessian over a block as a flat array."""
    inputs, labels = block
    is_positive = labels == cluster
    weights = np.where(is_positive, 0.5 / positive_rate, 0.5 / (1 - positive_rate))
    logits = coefficients @ inputs
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    probs = np.exp(logits - softplus)
    hessian = (inputs * (weights * probs * (1 - probs))) @ inputs.T
    loss = weights @ (softplus - is_positive * logits)
    return np.r_[loss, inputs @ (weights * (probs - is_positive)), hessian.ravel()]


def fit_logistic(train: Labelled, inverse_penalty: float = 1.0) -> LogisticModel:
    """Fit a one-versus-rest model for each cluster, with balanced class weights.

    Returns a constant model if there are fewer than two clusters to separate.
    """
    n_coefs = 1 + len(FEATURES)
    clusters = sorted(train.sizes) or list(range(N_SEGMENTS))
    best_coefs, step = np.zeros((2, len(clusters), n_coefs))
    if len(train.sizes) < 2:
        return LogisticModel(clusters, best_coefs.tolist(), [0.0] * len(clusters))
    positive_rates = [train.sizes[cluster] / train.n_rows for cluster in clusters]
    penalty = np.r_[0, np.full(len(FEATURES), 1 / inverse_penalty)]
    objectives = np.full(len(clusters), np.inf)
    unconverged = np.ones(len(clusters), bool)

    with CachedBlocks(
        train.rows.select(*FEATURES, "cluster"), train.n_rows, _to_block
    ) as blocks:
        for _ in range(MAX_PASSES):
            trials = {
                model: best_coefs[model] - step[model]
                for model in np.flatnonzero(unconverged)
            }
            loss_args = [
                (clusters[model], positive_rates[model], coefs)
                for model, coefs in trials.items()
            ]
            sums = blocks.total(
                lambda block, all_args=loss_args: np.array(
                    [_loss_terms(block, *args) for args in all_args]
                )
            )
            for (model, trial), terms in zip(trials.items(), sums, strict=True):
                objective = terms[0] + penalty @ trial**2 / 2
                if objective > objectives[model] * (1 + TOLERANCE):
                    step[model] /= 2
                    continue
                gradient = terms[1 : 1 + n_coefs] + penalty * trial
                hessian = terms[1 + n_coefs :].reshape(n_coefs, n_coefs) + np.diag(
                    penalty
                )
                best_coefs[model], objectives[model] = trial, objective
                step[model] = np.linalg.solve(hessian, gradient)
                unconverged[model] = gradient @ step[model] > TOLERANCE * objective
            if not unconverged.any():
                break
    return LogisticModel(clusters, best_coefs.tolist(), objectives.tolist())

"""K-means that fits multiple random starts simultaneously.

MLlib fits one start per run and does not accept initial centres. Here each pass over the products
updates all unconverged starts, so ten starts, or ten for each of nine cluster counts, need no more
passes than the one that is slowest to converge.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import double_sql, seeded_hash, squared_distance_sql
from shelfwise.models.blocks import CachedBlocks
from shelfwise.operators.batches import as_matrix
from shelfwise.session import cached, core_count
from shelfwise.vocabulary import FEATURES

N_STARTS = 10
MAX_ROUNDS = 300
# A start has converged when no centre would move by more than this fraction of its cluster radius.
CONVERGENCE_TOLERANCE = 0.005
# Initial centres are chosen from a sample whose expected size is at most three times this value.
SEEDING_ROWS = 4_000
# Number of candidates evaluated for each initial centre after the first.
SEEDING_TRIALS = 8


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with each cluster's product count and sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        """The total within-cluster sum of squared distances (inertia)."""
        return self.costs.sum()


def _to_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the points and their weighted moments: count, squared norm and coordinates."""
    points = as_matrix(rows, FEATURES)
    moments = np.vstack([np.ones(rows.num_rows), (points**2).sum(0), points])
    return points, (moments * rows["weight"].to_numpy()).T.copy()


def _memberships(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a mask of each point's nearest centre, breaking ties by lowest index."""
    scores = -2 * centres @ points + (centres**2).sum(1)[:, None]
    is_nearest = scores == scores.min(0)
    is_assigned = np.zeros(points.shape[1], bool)
    for members in is_nearest:
        members &= ~is_assigned
        is_assigned |= members
    return is_nearest


def _cluster_sums(
    block: tuple[np.ndarray, np.ndarray], starts: Iterable[np.ndarray]
) -> np.ndarray:
    points, moments = block
    return np.vstack([_memberships(points, centres) @ moments for centres in starts])


def _lloyd_step(
    centres: np.ndarray, sums: np.ndarray
) -> tuple[Clustering, np.ndarray, bool]:
    """Return the clustering for ``centres``, the updated centres and a convergence flag."""
    sizes = sums[:, 0]
    square_sums = sums[:, 1]
    coord_sums = sums[:, 2:]
    means = np.divide(
        coord_sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    costs = (
        square_sums - 2 * (centres * coord_sums).sum(1) + sizes * (centres**2).sum(1)
    ).clip(0)
    gains = sizes * ((means - centres) ** 2).sum(1)
    converged = (gains <= CONVERGENCE_TOLERANCE**2 * costs + 1e-24 * square_sums).all()
    return Clustering(centres, sizes, costs), means, converged


def _init_centres(block: tuple, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd's algorithm on the sample."""
    points, weights = block[0], block[1][:, 0]
    selected, sq_dists, potential = [], np.full(len(weights), np.inf), weights
    while len(selected) < k and potential.sum() > 0:
        trials = rng.choice(
            len(potential),
            SEEDING_TRIALS if selected else 1,
            p=potential / potential.sum(),
        )
        trial_sq_dists = [
            np.minimum(sq_dists, ((points - points[:, [t]]) ** 2).sum(0))
            for t in trials
        ]
        best = np.argmin([weights @ distances for distances in trial_sq_dists])
        selected.append(trials[best])
        sq_dists, potential = trial_sq_dists[best], weights * trial_sq_dists[best]
    centres = valid_centres = points[:, selected].T
    for _ in range(MAX_ROUNDS):
        clustering, centres, converged = _lloyd_step(
            centres, _cluster_sums(block, [centres])
        )
        if clustering.sizes.all():
            valid_centres = clustering.centres
        if converged:
            break
    return valid_centres


def _sample_for_seeding(points_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return a weighted sample of the distinct points in ``points_df``, and the total point count.

    High-weight and outlying points are more likely to be sampled, as in a lightweight coreset
    (Bachem, Lucic and Krause, 2018), so small groups such as luxury products are not missed.
    """
    moments = [
        f"sum(weight * pow({name}, {n})) / sum(weight)"
        for n in (1, 2)
        for name in FEATURES
    ]
    n_points, n_rows, *values = points_df.selectExpr(
        "count(*)", "sum(weight)", *moments
    ).first()
    if not n_points:
        return points_df, 0
    mean, mean_square = np.reshape(values, (2, -1))
    variance = max(
        (mean_square - mean**2).sum(), 1e-12 * mean_square.sum(), np.finfo(float).tiny
    )
    scaled_sq_dist = (
        f"({squared_distance_sql(FEATURES, mean)}) / {double_sql(variance)}"
    )
    importance = f"1 / {n_points} + weight / {n_rows} * (1 + {scaled_sq_dist})"
    uniform_draw = F.pmod(seeded_hash(f"seeding {seed}", *FEATURES), 2**53) / 2**53
    probs_df = points_df.withColumn(
        "chance", F.expr(f"least(1, {SEEDING_ROWS} * ({importance}))")
    )
    sample_df = probs_df.filter(uniform_draw < F.col("chance"))
    return sample_df.selectExpr(*FEATURES, "weight / chance AS weight"), n_points


def _init_centres_in_parallel(
    sample_df: DataFrame, counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Compute initial centres for each cluster count in ``counts``, in parallel tasks."""
    n_tasks = min(len(counts), core_count(sample_df.sparkSession))

    def init_task_centres(rows: pa.Table) -> pa.Table:
        starts = range(rows["task"][0].as_py(), len(counts), n_tasks)
        block = _to_block(rows.sort_by([(name, "ascending") for name in FEATURES]))
        centres = [
            _init_centres(
                block, counts[start], np.random.default_rng([seed, start])
            ).tolist()
            for start in starts
        ]
        return pa.table({"start": starts, "centres": centres})

    replicated_df = sample_df.withColumn(
        "task", F.expr(f"explode(sequence(0, {n_tasks - 1}))")
    )
    by_task = replicated_df.repartitionById(n_tasks, "task").groupBy("task")
    centres_df = by_task.applyInArrow(
        init_task_centres, "start bigint, centres array<array<double>>"
    )
    return [np.array(row.centres) for row in sorted(centres_df.collect())]


def _relocate_empty_centre(clustering: Clustering, means: np.ndarray) -> np.ndarray:
    """Split the highest-cost cluster by moving an empty cluster's centre next to its centre."""
    max_cost_cluster = clustering.costs.argmax()
    radius = np.sqrt(
        clustering.costs[max_cost_cluster] / max(clustering.sizes[max_cost_cluster], 1)
    )
    direction = np.random.default_rng(0).normal(size=len(FEATURES))
    means[clustering.sizes.argmin()] = (
        means[max_cost_cluster] + CONVERGENCE_TOLERANCE * radius * direction
    )
    return means


def _run_until_converged(
    blocks: CachedBlocks, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Run Lloyd's algorithm over all products until every start has converged."""
    results, pending = {}, dict(enumerate(starts))
    for _ in range(MAX_ROUNDS):
        current, pending = pending, {}
        sums = blocks.total(
            lambda block, centre_sets=list(current.values()): _cluster_sums(
                block, centre_sets
            )
        )
        for start, centres in current.items():
            start_sums = sums[: len(centres)]
            sums = sums[len(centres) :]
            results[start], means, converged = _lloyd_step(centres, start_sums)
            if not results[start].sizes.all():
                pending[start] = _relocate_empty_centre(results[start], means)
            elif not converged:
                pending[start] = means
        if not pending:
            break
    return list(results.values())


def fit_kmeans(
    products: DataFrame,
    cluster_counts: Iterable[int],
    n_starts: int = N_STARTS,
    seed: int = 0,
) -> dict[int, list[Clustering]]:
    """Fit k-means on the feature columns with ``n_starts`` independent starts per cluster count.

    With fewer distinct points than clusters, each point becomes a centre. Empty input gives no fits.
    """
    fits = {k: [] for k in cluster_counts}
    counts = [k for k in fits for _ in range(n_starts)]
    with cached(
        products.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
    ) as points_df:
        sample_df, n_points = _sample_for_seeding(points_df, seed)
        if n_points:
            starts = _init_centres_in_parallel(sample_df, counts, seed)
            with CachedBlocks(points_df, n_points, _to_block) as blocks:
                for k, clustering in zip(
                    counts, _run_until_converged(blocks, starts), strict=True
                ):
                    fits[k].append(clustering)
    return fits


def refine_segments(
    products: DataFrame, n_products: int, centres: Mapping[int, np.ndarray]
) -> tuple[dict[int, np.ndarray], int]:
    """Run Lloyd's algorithm from the stored clusters' centres until no product is reassigned.

    Returns the centres used in the last round, and the number of rounds. Previous assignments are
    recomputed from the previous centres, so no per-product state is kept between passes.
    """
    if not centres:
        return {}, 0
    clusters = np.array(sorted(centres))

    def to_block(rows: pa.Table) -> tuple:
        return *_to_block(rows), clusters[:, None] == rows["cluster"].to_numpy()

    def aggregate(
        block: tuple, previous: np.ndarray | None, current: np.ndarray
    ) -> np.ndarray:
        points, moments, stored_members = block
        members = _memberships(points, current)
        reassigned = members & ~(
            stored_members if previous is None else _memberships(points, previous)
        )
        return np.column_stack([members @ moments, reassigned.sum(1)])

    points_df = products.select(*FEATURES, "cluster", F.lit(1).alias("weight"))
    last_centres, next_centres = None, np.array(
        [centres[cluster] for cluster in clusters]
    )
    with CachedBlocks(points_df, n_products, to_block) as blocks:
        for n_rounds in range(1, MAX_ROUNDS + 1):
            sums = blocks.total(
                lambda block, centre_sets=(last_centres, next_centres): aggregate(
                    block, *centre_sets
                )
            )
            last_centres, next_centres = (
                next_centres,
                _lloyd_step(next_centres, sums[:, :-1])[1],
            )
            if not sums[:, -1].any():
                break
    return dict(zip(clusters.tolist(), last_centres, strict=True)), n_rounds

"""Test K-means invariants and compare clustering cost with the best of ten MLlib runs."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from shelfwise.models import blocks, kmeans
from shelfwise.plans import segmentation
from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.vocabulary import FEATURES
from tests.helpers import (
    assert_same_rows,
    to_matrix,
    run_duckdb,
    scaled_products,
    squared_distances,
    write_tables,
)


def run_lloyd(points, labels, centroids):
    """Run Lloyd's algorithm and return the final labels, squared distances and iteration count."""
    for n_iterations in range(1, 301):
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(0)
        sq_dists = squared_distances(points, centroids)
        labels, previous_labels = sq_dists.argmin(1), labels
        if (labels == previous_labels).all():
            break
    return labels, sq_dists.min(1), n_iterations


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(99), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(
            run_lloyd(
                points, squared_distances(points, centroids).argmin(1), centroids
            )[1].sum()
        )
    return min(costs)


def assert_converged(points, fit):
    fit = fit.sort_values("cluster")
    sq_dists = squared_distances(points, to_matrix(fit))
    labels = sq_dists.argmin(1)
    assert list(fit["cluster"]) == list(range(len(fit)))
    assert list(fit["n_products"]) == list(np.bincount(labels))
    assert np.allclose(fit["cost"], np.bincount(labels, sq_dists.min(1)))
    means = [points[labels == cluster].mean(0) for cluster in fit["cluster"]]
    assert np.abs(to_matrix(fit) - means).max() <= 0.01


@pytest.fixture(params=["one task", "many tasks and a thin sample"])
def layout(request, monkeypatch):
    if request.param != "one task":
        monkeypatch.setattr(blocks, "MAX_TASK_ROWS", 200)
        monkeypatch.setattr(kmeans, "SEEDING_ROWS", 150)


@pytest.mark.parametrize(
    "job", [segmentation.segment_products, segmentation.segment_products_scaled]
)
def test_stored_segments(spark, data_dir, job, layout):
    result_df = job(spark, data_dir)
    assert_same_rows(
        result_df.drop("cluster"), run_duckdb(data_dir, PRODUCT_FEATURES_SQL)
    )
    products = result_df.toPandas()
    points, labels = to_matrix(products), products["cluster"].to_numpy()
    if job is segmentation.segment_products_scaled:
        points = (points - points.min(0)) / np.ptp(points, 0).clip(1e-300)
    assert set(labels) == set(range(5))
    sq_dists = squared_distances(
        points, np.array([points[labels == c].mean(0) for c in range(5)])
    )
    assert (sq_dists.argmin(1) == labels).mean() >= 0.99
    assert sq_dists[np.arange(len(labels)), labels].sum() <= 1.1 * best_kmeans_cost(
        points, 5
    )


def test_all_runs_converge_and_lowest_cost_is_selected(spark, data_dir, layout):
    points = to_matrix(scaled_products(data_dir))
    fits_df = segmentation.kmeans_fit(spark, data_dir)
    runs = fits_df.toPandas().groupby("start_no")
    assert runs.size().to_dict() == dict.fromkeys(range(10), 5)
    for _, fit in runs:
        assert_converged(points, fit)
    costs = runs["cost"].sum()
    assert list(costs[runs["chosen"].all()]) == pytest.approx([costs.min()])
    assert costs.min() <= 1.1 * best_kmeans_cost(points, 5)


def test_cost_is_comparable_to_mllib(spark, shop_dir):
    products_df = spark.createDataFrame(scaled_products(shop_dir)).coalesce(1)
    vectors_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(products_df)
    mllib_cost = min(
        KMeans(k=5, seed=seed).fit(vectors_df).summary.trainingCost
        for seed in range(10)
    )
    assert (
        min(run.cost for run in kmeans.fit_kmeans(products_df, [5])[5])
        <= 1.02 * mllib_cost
    )


def test_cluster_count_sweep(spark, data_dir):
    points = to_matrix(scaled_products(data_dir))
    fits = segmentation.cluster_count_sweep(spark, data_dir).toPandas().groupby("k")
    assert fits.size().to_dict() == {k: k for k in range(2, 11)}
    for k, fit in fits:
        assert_converged(points, fit)
        assert fit["cost"].sum() <= 1.15 * best_kmeans_cost(points, k)


def test_cluster_count_is_capped_at_distinct_feature_vectors(spark, tmp_path):
    rows = [(str(n), 70 * (n % 3), 5, 5, 5, 0.1, 1, 0, 0, 0, 0) for n in range(40)]
    data_dir = write_tables(tmp_path, labeled_products=rows)
    assert segmentation.kmeans_fit(spark, data_dir).count() == 10 * 3
    sweep_df = segmentation.cluster_count_sweep(spark, data_dir)
    assert [row.k for row in sweep_df.collect()] == [2, 2, 3, 3, 3]


def assert_warm_start_matches_lloyd(spark, data_dir):
    products = scaled_products(data_dir)
    stored_labels = products["cluster"].to_numpy()
    labels, sq_dists, n_iterations = run_lloyd(
        to_matrix(products), stored_labels, np.full((5, 9), np.inf)
    )
    columns = (
        products["pdt_id"],
        stored_labels.tolist(),
        labels.tolist(),
        np.sqrt(sq_dists).tolist(),
    )
    expected = [(*row, n_iterations) for row in zip(*columns, strict=True)]
    assert_same_rows(segmentation.resegment_warm_start(spark, data_dir), expected)


def test_warm_start(spark, data_dir):
    assert_warm_start_matches_lloyd(spark, data_dir)


def test_empty_cluster_retains_its_centroid(spark, tmp_path):
    members = [(0, 1), (10, 1), (1, 2), (199, 2), (190, 4), (200, 4)]
    rows = [
        (str(score), score, 5, 5, 5, 1.0, 1, 0, 0, 0, cluster)
        for score, cluster in members
    ]
    assert_warm_start_matches_lloyd(
        spark, write_tables(tmp_path, labeled_products=rows)
    )

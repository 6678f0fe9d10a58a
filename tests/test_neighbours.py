"""Test broadcast and tiled neighbour search and preference filtering against brute force."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.kdtree import NO_POINT, KdTree
from shelfwise.operators import tiles
from shelfwise.operators.neighbours import NeighbourIndex, explode_neighbours
from shelfwise.operators.requests import valid_requests
from shelfwise.operators.scaling import FeatureRanges
from shelfwise.operators.wish_filter import count_matches
from shelfwise.plans import recommendation
from shelfwise.plans.recommendation_sql import PREFERENCE_FILTER_COUNTS_SQL
from shelfwise.sources.inputs import read_table
from shelfwise.vocabulary import SKIN_COLUMNS
from tests.helpers import (
    assert_same_rows,
    to_matrix,
    run_duckdb,
    scaled_products,
    squared_distances,
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    n_points=st.sampled_from([0, 1, 4, 33, 700]),
    n_values=st.sampled_from([1, 2, 5, 1_000]),
    n_ceilings=st.integers(0, 2),
    k=st.sampled_from([1, 5, 40]),
)
def test_kdtree_search_matches_brute_force(seed, n_points, n_values, n_ceilings, k):
    rng = np.random.default_rng(seed)
    points = rng.integers(n_values, size=(3 + n_ceilings, n_points)) / n_values
    queries = rng.integers(-1, n_values + 2, size=(3 + n_ceilings, 50)) / n_values
    indices, _ = KdTree(points, 3).nearest(queries, k)
    sq_distances = squared_distances(queries[:3].T, points[:3].T).round(9)
    for query, distances, result in zip(queries.T, sq_distances, indices, strict=True):
        eligible = (points[3:].T <= query[3:]).all(1)
        expected = [
            point for point in distances.argsort(kind="stable") if eligible[point]
        ][:k]
        assert list(result) == expected + [NO_POINT] * (k - len(expected))


def test_extreme_query_values_tie_all_points():
    points = np.random.default_rng(0).random((3, 200))
    indices, sq_distances = KdTree(points, 3).nearest(
        np.array([[1e300], [0.0], [0.0]]), 3
    )
    assert indices.tolist() == [[0, 1, 2]] and np.isfinite(sq_distances).all()


def test_near_duplicate_points_do_not_cause_full_scan():
    points = 0.5 + 1e-7 * np.random.default_rng(0).random((3, 20_000))
    tree = KdTree(points, 3)
    with mock.patch.object(tree, "_scan", wraps=tree._scan) as scan:
        indices, _ = tree.nearest(points[:, -10:], 5)
    assert (indices == range(5)).all()
    assert sum(len(call.args[1]) for call in scan.call_args_list) <= 10 * 5


def scaled_inputs(spark, data_dir):
    products_df = read_table(spark, data_dir, "labeled_products")
    requests_df = valid_requests(read_table(spark, data_dir, "shopper_requests"))
    upper_bounds = {f"most_{name}": F.col(name) for name in ("price", *SKIN_COLUMNS)}
    ranges = FeatureRanges.fit(products_df)
    return *(
        ranges.scale(df.withColumns(upper_bounds)) for df in (products_df, requests_df)
    ), list(upper_bounds)


def brute_force_neighbours(products_df, requests_df, upper_bound_cols):
    products_df, requests_df = (
        products_df.orderBy("pdt_id").toPandas(),
        requests_df.toPandas(),
    )
    sq_distances = squared_distances(to_matrix(requests_df), to_matrix(products_df))
    for name in upper_bound_cols:
        sq_distances[to_matrix(requests_df, [name]) < products_df[name].to_numpy()] = (
            np.inf
        )
    return [
        (request_id, rank, products_df["pdt_id"][idx], float(np.sqrt(distances[idx])))
        for request_id, distances in zip(
            requests_df["request_id"], sq_distances, strict=True
        )
        for rank, idx in enumerate(
            distances.round(9).argsort(kind="stable")[:5], start=1
        )
        if np.isfinite(distances[idx])
    ]


@pytest.fixture(params=["broadcast", "tiles", "oversized cells"])
def broadcast_rows(request, monkeypatch):
    if request.param == "oversized cells":
        monkeypatch.setattr(tiles, "MAX_SAMPLE_ROWS", 140)
        monkeypatch.setattr(tiles, "MAX_TILE_ROWS", 20)
    return tiles.BROADCAST_ROWS if request.param == "broadcast" else 80


@pytest.mark.parametrize("constrained", [False, True])
def test_neighbours_are_exact(spark, data_dir, broadcast_rows, constrained):
    products_df, requests_df, upper_bound_cols = scaled_inputs(spark, data_dir)
    upper_bound_cols = upper_bound_cols if constrained else []
    index = NeighbourIndex(
        products_df, 5, upper_bound_cols, broadcast_rows=broadcast_rows
    )
    neighbours_df = explode_neighbours(
        index.search(requests_df, "request_id"), "request_id", "pdt_id"
    )
    assert_same_rows(
        neighbours_df,
        brute_force_neighbours(products_df, requests_df, upper_bound_cols),
    )


def test_distances_are_within_approximation_factor(spark, shop_dir, broadcast_rows):
    products_df, requests_df, _ = scaled_inputs(spark, shop_dir)
    index = NeighbourIndex(products_df, 5, slack=1.5, broadcast_rows=broadcast_rows)
    neighbours = explode_neighbours(
        index.search(requests_df, "request_id"), "request_id", "pdt_id"
    ).collect()
    exact = {
        row[:2]: row[3] for row in brute_force_neighbours(products_df, requests_df, [])
    }
    assert len(neighbours) == len(exact)
    for request_id, rank, _, distance in neighbours:
        assert (
            exact[request_id, rank] - 1e-6
            <= distance
            <= 1.5 * exact[request_id, rank] + 1e-6
        )


def test_filter_counts_are_exact(spark, data_dir, broadcast_rows):
    requests_df = read_table(spark, data_dir, "shopper_requests")
    products_df = read_table(spark, data_dir, "labeled_products")
    expected = run_duckdb(data_dir, PREFERENCE_FILTER_COUNTS_SQL)
    assert_same_rows(count_matches(requests_df, products_df, broadcast_rows), expected)


def test_approximate_knn_closely_matches_exact_knn(spark, data_dir):
    exact = recommendation.predict_cluster_knn_approx(
        spark, data_dir, slack=1.0
    ).toPandas()
    approx = recommendation.predict_cluster_knn_approx(spark, data_dir).toPandas()
    joined = approx.merge(exact, on="request_id", suffixes=("", "_exact"), how="outer")
    assert (joined["radius"] >= joined["radius_exact"] - 1e-6).all()
    assert (joined["radius"] <= 1.2 * joined["radius_exact"]).mean() >= 0.95
    assert (joined["cluster"] == joined["cluster_exact"]).mean() >= 0.97


def test_similar_products_are_within_approximation_factor_across_tiles(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(tiles, "BROADCAST_ROWS", 200)
    products = scaled_products(shop_dir)
    distances = np.sqrt(squared_distances(to_matrix(products), to_matrix(products)))
    np.fill_diagonal(distances, np.inf)
    neighbours = recommendation.similar_products_approx(spark, shop_dir).toPandas()
    ranked_distances = (
        neighbours.sort_values(["pdt_id", "place"])["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    assert (ranked_distances > 1.2 * np.sort(distances)[:, :5] + 1e-6).sum() == 0


def test_similar_products_have_high_recall(spark, data_dir):
    products = scaled_products(data_dir)
    distances = np.sqrt(squared_distances(to_matrix(products), to_matrix(products)))
    np.fill_diagonal(distances, np.inf)
    neighbours = recommendation.similar_products_approx(spark, data_dir).toPandas()
    neighbours = neighbours.sort_values(["pdt_id", "place"])
    assert list(neighbours["place"]) == [1, 2, 3, 4, 5] * len(products)
    assert not neighbours.duplicated(["pdt_id", "similar_pdt_id"]).any()
    product_idx, neighbour_idx = (
        products["pdt_id"].searchsorted(neighbours[c])
        for c in ("pdt_id", "similar_pdt_id")
    )
    assert np.allclose(neighbours["distance"], distances[product_idx, neighbour_idx])
    assert (np.diff(neighbours["distance"].to_numpy().reshape(-1, 5)) >= 0).all()
    assert (
        neighbours["distance"] <= np.sort(distances)[product_idx, 4] + 1e-9
    ).mean() >= 0.93

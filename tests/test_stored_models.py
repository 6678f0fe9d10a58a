"""Test that jobs read persisted upstream outputs and saved models are served without refitting."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from shelfwise.models import ensemble
from shelfwise.models.settings import ModelSettings
from shelfwise.operators import tiles
from shelfwise.operators.neighbours import NeighbourIndex, explode_neighbours
from shelfwise.plans import classification, end_to_end, preparation, recommendation
from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.streaming import shoppers
from shelfwise.vocabulary import SCORES, SKIN_COLUMNS, SKIN_TYPE_LETTERS
from tests import slow_pages
from tests.helpers import (
    assert_same_rows,
    write_input_files,
    corrupt_files,
    to_matrix,
    run_duckdb,
    scaled_products,
    squared_distances,
    table_rows,
    write_tables,
)
from tests.test_neighbours import brute_force_neighbours, scaled_inputs


def read_tuples(data_dir, table_name):
    return [tuple(row.values()) for row in table_rows(data_dir, table_name)]


def forbid_fitting(monkeypatch):
    monkeypatch.setattr(
        ensemble.Experiment, "prepare", lambda *_: pytest.fail("fitted again")
    )


def test_each_job_reads_persisted_upstream_output(spark, shop_dir, tmp_path):
    output_dir = str(tmp_path / "run")
    settings = ModelSettings(forest_trees=100)
    result_df = end_to_end.retrain_from_stored_tables(
        spark, shop_dir, output_dir, n_segments=6, settings=settings
    )
    answers = [(a[2], *a[3:6], a[1], a[6]) for a in slow_pages.all_answers(shop_dir)]
    history_dir = write_tables(
        tmp_path / "history",
        products=read_tuples(shop_dir, "products")
        + [c[2:] for c in slow_pages.all_cards(shop_dir)],
        review_detail=read_tuples(shop_dir, "review_detail") + answers,
    )
    expected_features = run_duckdb(history_dir, PRODUCT_FEATURES_SQL)
    assert_same_rows(
        result_df.select(expected_features.column_names), expected_features
    )

    def run_sql(query):
        return preparation.sql_query(spark, output_dir, query)

    joins = (
        f"SEMI JOIN {name} USING (pdt_id)"
        for name in ("features", "listings", "answers")
    )
    segments = dict(
        run_sql(f"SELECT pdt_id, cluster FROM segments {' '.join(joins)}").collect()
    )
    assert len(segments) == len(expected_features) and set(segments.values()) == set(
        range(6)
    )
    leaderboard = classification.model_leaderboard(
        spark, output_dir, settings
    ).toArrow()
    assert_same_rows(run_sql("FROM accuracies"), leaderboard)
    for row in leaderboard.to_pylist():
        use_lower_threshold = row["model"] in ("knn_classify", "logistic_ovr")
        assert row["test_accuracy"] >= (0.5 if use_lower_threshold else 0.7)
    recommendations_df = recommendation.recommend_products(
        spark, f"{output_dir},{shop_dir}"
    )
    valid_rows = recommendations_df.where("valid").collect()
    assert valid_rows and all(segments[rec.pdt_id] == rec.cluster for rec in valid_rows)


def test_second_shopper_request_does_not_refit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    serve = partial(recommendation.filter_for_shopper, spark, awkward_dir)
    expected_df = serve(price=9e4)
    serve(output_dir=str(tmp_path))
    forbid_fitting(monkeypatch)
    assert_same_rows(serve(price=9e4, output_dir=str(tmp_path)), expected_df)


def test_restarted_stream_uses_segments_matching_its_model(
    spark, awkward_dir, tmp_path
):
    products, requests = (
        read_tuples(awkward_dir, name)
        for name in ("labeled_products", "shopper_requests")
    )
    for shift, batch in enumerate([requests[:40], requests[40:]]):
        relabelled = [
            (*product[:-1], (product[-1] + shift) % 5) for product in products
        ]
        write_tables(tmp_path, labeled_products=relabelled)
        data_dir = write_input_files(tmp_path, str(shift), shopper_requests=batch)
        recommendations = shoppers.stream_recommendations(
            spark, data_dir, f"{tmp_path}/run"
        ).collect()
    original_segments = {product[0]: product[-1] for product in products}
    assert len(recommendations) > 40 and all(
        original_segments[rec.pdt_id] == rec.cluster for rec in recommendations
    )


def test_saved_index_reads_only_probed_tiles(spark, shop_dir, tmp_path, monkeypatch):
    products, requests, _ = scaled_inputs(spark, shop_dir)
    NeighbourIndex(products, 5, broadcast_rows=200).save(str(tmp_path))
    index = NeighbourIndex.load(spark, str(tmp_path), 5)
    query_df = requests.orderBy("request_id").limit(1)
    probed_tiles = set()
    original_visit = tiles.Tiles.visit

    def spy_visit(catalog, probes, *args):
        probed_tiles.update(f"tile={row.tile}" for row in probes.collect())
        return original_visit(catalog, probes, *args)

    monkeypatch.setattr(tiles.Tiles, "visit", spy_visit)
    index.search(query_df, "request_id")
    unprobed_files = [
        f
        for f in tmp_path.glob("tiles/*/*.parquet")
        if f.parent.name not in probed_tiles
    ]
    corrupt_files(*unprobed_files)
    neighbours_df = explode_neighbours(
        index.search(query_df, "request_id"), "request_id", "pdt_id"
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(products, query_df, []))
    assert len(unprobed_files) > 2 * len(probed_tiles)


def test_padded_tiles_stay_within_error_bounds(spark, shop_dir, monkeypatch):
    data_dir = str(Path(shop_dir).with_name("sf0.1"))
    exact_predictions = recommendation.predict_cluster_knn_approx(
        spark, data_dir, 1.0
    ).toPandas()
    exact_neighbours = recommendation.similar_products_approx(
        spark, data_dir, 1.0
    ).toPandas()
    monkeypatch.setattr(tiles, "BROADCAST_ROWS", 2_000)
    predictions = recommendation.predict_cluster_knn_approx(spark, data_dir).toPandas()
    merged = predictions.merge(
        exact_predictions, on="request_id", suffixes=("", "_exact"), how="outer"
    )
    assert (merged["radius"] >= merged["radius_exact"] - 1e-6).all()
    assert (merged["radius"] <= 1.2 * merged["radius_exact"]).mean() >= 0.95
    assert (merged["cluster"] == merged["cluster_exact"]).mean() >= 0.97
    neighbours = recommendation.similar_products_approx(spark, data_dir).toPandas()
    exact_radius = exact_neighbours.groupby("pdt_id")["distance"].max()
    assert len(neighbours) == len(exact_neighbours)
    assert (
        neighbours["distance"] <= neighbours["pdt_id"].map(exact_radius) + 1e-9
    ).mean() >= 0.93


def test_tuning_scores_each_fold_and_saves_best_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scores = classification.tune_ensemble(
        spark, awkward_dir, str(tmp_path), n_folds=3
    ).toPandas()
    products = scaled_products(awkward_dir)
    fold_ids = products.groupby("cluster").cumcount() % 3
    labels = products["cluster"].to_numpy()
    sq_dists = squared_distances(to_matrix(products), to_matrix(products)).round(9)
    assert len(scores) == 27
    for row in scores[scores["model"] == "knn_classify"].itertuples():
        test_mask = (fold_ids == row.fold).to_numpy()
        neighbours = sq_dists[test_mask][:, ~test_mask].argsort(kind="stable")[
            :, : int(row.setting)
        ]
        predictions = [
            np.bincount(neighbour_labels).argmax()
            for neighbour_labels in labels[~test_mask][neighbours]
        ]
        assert (row.n_test, row.n_correct) == (
            test_mask.sum(),
            (predictions == labels[test_mask]).sum(),
        )
    accuracy = scores.groupby(["model", "setting"])["n_correct"].sum() / len(products)
    best_params = dict(accuracy.groupby("model").idxmax().tolist())
    assert list(scores["chosen"]) == list(
        scores["setting"] == scores["model"].map(best_params)
    )

    forbid_fitting(monkeypatch)
    model_dir = f"{tmp_path}/tuned_ensemble"
    model = ensemble.SavedEnsemble(spark, model_dir).load()
    saved_params = (
        model.settings.tree_depth,
        model.settings.n_neighbours,
        model.settings.inverse_penalty,
    )
    assert saved_params == tuple(best_params.values()) and model.tree.nodes[
        0
    ].n_products == len(products)
    assert (
        recommendation.predict_cluster(spark, awkward_dir, model_dir=model_dir).count()
        > 0
    )


def test_recommendation_fit_reports_match_rates_in_predicted_segment(
    spark, awkward_dir
):
    products = pd.read_parquet(f"{awkward_dir}/labeled_products.parquet")
    requests_by_id = {
        request["request_id"]: request
        for request in table_rows(awkward_dir, "shopper_requests")
    }
    column_by_skin_type = dict(zip(SKIN_TYPE_LETTERS, SKIN_COLUMNS, strict=True))
    expected = []
    for request_id, cluster, *_ in recommendation.predict_cluster(
        spark, awkward_dir
    ).collect():
        request, members = (
            requests_by_id[request_id],
            products[products["cluster"] == cluster],
        )
        skin_mask, price_mask = (
            members[column_by_skin_type[request["skin_type"]]] == 1,
            members["price"] <= request["price"],
        )
        score_mask = (members[list(SCORES)] >= [request[name] for name in SCORES]).all(
            axis=1
        )
        match_rates = (
            float(mask.mean())
            for mask in (
                skin_mask,
                price_mask,
                score_mask,
                skin_mask & price_mask & score_mask,
            )
        )
        expected.append((request_id, cluster, len(members), *match_rates))
    assert_same_rows(recommendation.recommendation_fit(spark, awkward_dir), expected)

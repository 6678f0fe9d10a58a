"""Test that recommendations come from the predicted segment and are distributed across it."""

import shutil

import numpy as np
import pandas as pd
import pytest

from shelfwise.models import ensemble
from shelfwise.operators.requests import valid_requests
from shelfwise.plans import (
    end_to_end,
    merchandising,
    recommendation,
    recommendation_sql,
)
from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.sources import schemas
from shelfwise.sources.inputs import read_table
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import PROBABILITIES
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    to_matrix,
    collect_sorted_rows,
    run_duckdb,
    scaled_products,
    stop_during_write,
    write_tables,
)


def stored_segments(data_dir):
    return scaled_products(data_dir).set_index("pdt_id")["cluster"]


def assert_drawn_uniformly(recommendations, segments):
    """Assert that recommendations belong to their segment and pass a chi-squared uniformity test."""
    assert list(segments[recommendations["pdt_id"]]) == list(recommendations["cluster"])
    counts = (
        recommendations["pdt_id"].value_counts().reindex(segments.index, fill_value=0)
    )
    expected = counts.groupby(segments).transform("mean")
    chi2_terms = ((counts - expected) ** 2 / expected).dropna()
    degrees_of_freedom = len(chi2_terms) - recommendations["cluster"].nunique()
    assert abs(chi2_terms.sum() - degrees_of_freedom) <= 4 * np.sqrt(
        2 * degrees_of_freedom
    )


def test_recommendations_come_from_predicted_segment(spark, data_dir):
    result_df = recommendation.recommend_products(spark, data_dir)
    validation_sql = f"SELECT request_id, problem IS NULL FROM ({recommendation_sql.PREFERENCE_ROWS_SQL})"
    assert_same_rows(
        result_df.select("request_id", "valid"), run_duckdb(data_dir, validation_sql)
    )
    assert result_df.where(
        "NOT valid AND (cluster IS NOT NULL OR pdt_id IS NOT NULL)"
    ).isEmpty()
    predictions_df = recommendation.predict_cluster(spark, data_dir).select(
        "request_id", "cluster"
    )
    assert_same_rows(
        result_df.where("valid").select("request_id", "cluster"), predictions_df
    )
    assert_drawn_uniformly(
        result_df.where("valid").toPandas(), stored_segments(data_dir)
    )


def test_ensemble_predictions_mostly_match_knn(spark, shop_dir):
    ensemble_predictions = recommendation.predict_cluster(spark, shop_dir).toPandas()
    knn_predictions = run_duckdb(
        shop_dir, recommendation_sql.PREDICT_CLUSTER_KNN_SQL
    ).to_pandas()
    joined = ensemble_predictions.merge(knn_predictions, on="request_id", how="outer")
    assert (joined["cluster_x"] == joined["cluster_y"]).mean() >= 0.88


def test_saved_ensemble_reproduces_predictions_without_retraining(
    spark, awkward_dir, tmp_path, monkeypatch
):
    experiment = ensemble.Experiment.prepare(
        read_table(spark, awkward_dir, "labeled_products")
    )
    requests_df = valid_requests(read_table(spark, awkward_dir, "shopper_requests"))
    expected_df = ensemble.VotingEnsemble.fit(experiment).classify(requests_df)
    recommendation.predict_cluster(spark, awkward_dir, str(tmp_path))
    monkeypatch.setattr(
        ensemble, "fit_logistic", lambda _: pytest.fail("trained again")
    )
    result_df = recommendation.predict_cluster(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result_df, expected_df.select(result_df.columns))


def test_extreme_preferences_produce_valid_probabilities(spark, awkward_dir, tmp_path):
    preferences = [
        (2**63 - 1, 0, 0, 0, 1.0),
        (0, -(2**63), 0, 0, 1.7e308),
        (0, 0, 0, 0, -1e300),
    ]
    rows = [
        (request_id, None, timestamp_at(0), *values, "민감성")
        for request_id, values in enumerate(preferences)
    ]
    data_dir = write_tables(tmp_path, shopper_requests=rows)
    shutil.copy(f"{awkward_dir}/labeled_products.parquet", data_dir)
    result = recommendation.predict_cluster(spark, data_dir).toPandas()
    assert np.allclose(to_matrix(result, PROBABILITIES).sum(1), [1, 1, 1])
    assert (result["cluster"] == to_matrix(result, PROBABILITIES).argmax(1)).all()


def test_filter_returns_all_products_in_one_segment(spark, shop_dir):
    segments = stored_segments(shop_dir)
    default_result = recommendation.filter_for_shopper(spark, shop_dir).toPandas()
    premium_result = recommendation.filter_for_shopper(
        spark, shop_dir, 180, 170, 140, 170, 2e5
    ).toPandas()
    for result in default_result, premium_result:
        assert sorted(result["pdt_id"]) == list(
            segments.index[segments == result["cluster"][0]]
        )
        assert result["recommended"].sum() == 1
        assert (
            result["probability"].nunique() == 1
            and 0.2 <= result["probability"][0] <= 1
        )
    most_expensive_cluster = (
        scaled_products(shop_dir).groupby("cluster")["price"].mean().idxmax()
    )
    assert (
        premium_result["cluster"][0]
        == most_expensive_cluster
        != default_result["cluster"][0]
    )


@pytest.mark.parametrize("wish", [{"skin_type": "dry"}, {"price": float("nan")}])
def test_filter_rejects_invalid_preferences(spark, shop_dir, wish):
    with pytest.raises(ValueError):
        recommendation.filter_for_shopper(spark, shop_dir, **wish)


def test_recommend_evenly_balances_counts_within_segment(spark, data_dir):
    result_df = recommendation.recommend_evenly(spark, data_dir)
    segments = stored_segments(data_dir)
    nearest_segments = run_duckdb(data_dir, recommendation_sql.NEAREST_SEGMENTS_SQL)
    assert_same_rows(
        result_df.drop("pdt_id"), nearest_segments.drop_columns("shopper_id")
    )
    recommendations = result_df.toPandas()
    assert list(segments[recommendations["pdt_id"]]) == list(recommendations["cluster"])
    counts = (
        recommendations["pdt_id"]
        .value_counts()
        .reindex(segments.index, fill_value=0)
        .groupby(segments)
    )
    assert (counts.max() - counts.min()).max() <= 1


def test_random_pick_samples_within_segment_and_varies_by_seed(spark, shop_dir):
    segments = stored_segments(shop_dir)
    first, second = (
        recommendation.random_pick(spark, shop_dir, seed).collect() for seed in (1, 2)
    )
    assert {
        row.cluster: row.n_candidates for row in first
    } == segments.value_counts().to_dict()
    assert all(segments[row.pdt_id] == row.cluster for row in first + second)
    assert not set(first) & set(second)


def test_coverage_of_listings_and_recommendations(spark, awkward_dir):
    catalog_ids = stored_segments(awkward_dir).index
    impressions_by_channel = {
        "listings": pd.read_parquet(
            f"{awkward_dir}/products.parquet"
        ).drop_duplicates(),
        "recommendations": recommendation.recommend_products(
            spark, awkward_dir
        ).toPandas(),
    }
    expected = []
    for channel, impressions in impressions_by_channel.items():
        counts = np.sort(
            impressions["pdt_id"].value_counts().reindex(catalog_ids, fill_value=0)
        )[::-1]
        total = counts.sum()
        gini = np.abs(counts[:, None] - counts).sum() / (2 * len(counts) * total)
        n_products_for_half = np.searchsorted(counts.cumsum(), total / 2) + 1
        top_share = counts[:5].sum() / total
        n_shown = (counts > 0).sum()
        expected.append(
            (channel, len(counts), n_shown, total, top_share, n_products_for_half, gini)
        )
    assert_same_rows(
        merchandising.recommendation_coverage(spark, awkward_dir), expected
    )


def test_pages_to_recommendations(spark, data_dir, tmp_path):
    result = end_to_end.pages_to_recommendations(
        spark, data_dir, str(tmp_path)
    ).toPandas()

    def read_stored_table(name, schema):
        return StoredTable(spark, str(tmp_path / name), schema).read()

    collected_dir = write_tables(
        tmp_path / "collected",
        products=collect_sorted_rows(
            read_stored_table("catalog_listings", schemas.LISTINGS_SCHEMA)
        ),
        review_detail=collect_sorted_rows(
            read_stored_table("catalog_answers", schemas.ANSWERS_SCHEMA)
        ),
    )
    features = run_duckdb(collected_dir, PRODUCT_FEATURES_SQL)
    assert_same_rows(
        read_stored_table("segments", schemas.PRODUCT_FEATURES_SCHEMA), features
    )
    products, recommendations = (
        result[result["kind"] == kind] for kind in ("product", "request")
    )
    assert sorted(products["id"]) == sorted(features["pdt_id"].to_pylist())
    assert products["id"].equals(products["pdt_id"])
    assert set(products["cluster"]) == set(range(5))
    requests = run_duckdb(data_dir, recommendation_sql.PREFERENCE_ROWS_SQL).to_pandas()
    assert sorted(recommendations["id"]) == sorted(
        map(str, requests["request_id"][pd.isna(requests["problem"])])
    )
    assert_drawn_uniformly(recommendations, products.set_index("pdt_id")["cluster"])


def test_pipeline_resumes_from_persisted_stages(spark, awkward_dir, tmp_path):
    expected = collect_sorted_rows(
        end_to_end.pages_to_recommendations(spark, awkward_dir)
    )
    for _ in range(4):
        with stop_during_write(3):
            end_to_end.pages_to_recommendations(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        resumed_df = end_to_end.pages_to_recommendations(
            spark, awkward_dir, str(tmp_path)
        )
        assert_same_rows(resumed_df, expected)
    completed_dirs = [marker.parent.parent for marker in tmp_path.rglob("_SUCCESS")]
    assert len(completed_dirs) == len(set(completed_dirs))

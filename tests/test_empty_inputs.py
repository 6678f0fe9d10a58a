"""Test that training and estimation jobs return no rows, rather than fail, on empty input."""

import pytest

from shelfwise.plans import (
    classification,
    end_to_end,
    merchandising,
    recommendation,
    segmentation,
)
from shelfwise.streaming import shoppers

EMPTY_INPUT_JOBS = [
    classification.stratified_split,
    classification.soft_vote,
    classification.random_forest,
    classification.boosted_trees,
    classification.logistic_coefficients,
    classification.decision_tree_rules,
    classification.tune_ensemble,
    segmentation.segment_products_scaled,
    segmentation.kmeans_fit,
    segmentation.cluster_count_sweep,
    segmentation.resegment_warm_start,
    merchandising.brand_price_quantiles_approx,
    merchandising.daily_reach_approx,
    merchandising.overexposed_products_approx,
    recommendation.recommend_products,
    recommendation.filter_for_shopper,
    recommendation.recommendation_fit,
    recommendation.recommend_evenly,
    recommendation.similar_products_approx,
    end_to_end.pages_to_recommendations,
    end_to_end.retrain_from_stored_tables,
    shoppers.stream_recommendations,
]


@pytest.mark.parametrize("job", EMPTY_INPUT_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

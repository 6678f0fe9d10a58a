"""Tests that each job with a SQL equivalent matches DuckDB's rows, column names and types."""

import pytest

from shelfwise.plans import (
    classification,
    classification_sql,
    collection,
    collection_sql,
    merchandising,
    merchandising_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    recommendation,
    recommendation_sql,
    segmentation,
    segmentation_sql,
)
from shelfwise.streaming import catalog, shoppers, shoppers_sql
from tests.helpers import assert_same_rows, run_duckdb

SQL_BY_JOB = {
    collection.listing_urls: collection_sql.LISTING_URLS_SQL,
    collection.product_pages_to_fetch: collection_sql.PRODUCT_PAGES_TO_FETCH_SQL,
    preparation.join_reviews: preparation_sql.JOIN_REVIEWS_SQL,
    preparation.scored_answers: preparation_sql.SCORED_ANSWERS_SQL,
    preparation.pivot_first: preparation_sql.PIVOT_FIRST_SQL,
    preparation.product_features: preparation_sql.PRODUCT_FEATURES_SQL,
    preparation.product_features_total: preparation_sql.PRODUCT_FEATURES_TOTAL_SQL,
    preparation.head_rows: preparation_sql.HEAD_ROWS_SQL,
    preparation.refresh_features: preparation_sql.REFRESH_FEATURES_SQL,
    quality.profile_columns: quality_sql.PROFILE_COLUMNS_SQL,
    quality.align_listings_and_surveys: quality_sql.ALIGN_LISTINGS_AND_SURVEYS_SQL,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL_SQL,
    quality.incomplete_products: quality_sql.INCOMPLETE_PRODUCTS_SQL,
    quality.misfiled_makeup: quality_sql.MISFILED_MAKEUP_SQL,
    quality.unmapped_answers: quality_sql.UNMAPPED_ANSWERS_SQL,
    quality.survey_percent_audit: quality_sql.SURVEY_PERCENT_AUDIT_SQL,
    quality.survey_drift: quality_sql.SURVEY_DRIFT_SQL,
    quality.compact_surveys: quality_sql.COMPACT_SURVEYS_SQL,
    merchandising.price_history: merchandising_sql.PRICE_HISTORY_SQL,
    merchandising.brand_scorecard: merchandising_sql.BRAND_SCORECARD_SQL,
    merchandising.exposure_concentration: merchandising_sql.EXPOSURE_CONCENTRATION_SQL,
    merchandising.weekly_top_exposure: merchandising_sql.WEEKLY_TOP_EXPOSURE_SQL,
    merchandising.segment_best_sellers: merchandising_sql.SEGMENT_BEST_SELLERS_SQL,
    merchandising.review_growth: merchandising_sql.REVIEW_GROWTH_SQL,
    merchandising.exposure_uplift: merchandising_sql.EXPOSURE_UPLIFT_SQL,
    segmentation.cluster_assign: segmentation_sql.CLUSTER_ASSIGN_SQL,
    segmentation.segment_migration: segmentation_sql.SEGMENT_MIGRATION_SQL,
    segmentation.segment_profiles: segmentation_sql.SEGMENT_PROFILES_SQL,
    segmentation.segment_silhouette: segmentation_sql.SEGMENT_SILHOUETTE_SQL,
    classification.minmax_scale: classification_sql.MINMAX_SCALE_SQL,
    classification.class_weights: classification_sql.CLASS_WEIGHTS_SQL,
    classification.knn_confusion: classification_sql.KNN_CONFUSION_SQL,
    classification.training_drift: classification_sql.TRAINING_DRIFT_SQL,
    recommendation.preference_rows: recommendation_sql.PREFERENCE_ROWS_SQL,
    recommendation.predict_cluster_knn: recommendation_sql.PREDICT_CLUSTER_KNN_SQL,
    recommendation.closest_products: recommendation_sql.CLOSEST_PRODUCTS_SQL,
    recommendation.preference_filter_counts: recommendation_sql.PREFERENCE_FILTER_COUNTS_SQL,
    recommendation.unmet_demand: recommendation_sql.UNMET_DEMAND_SQL,
    recommendation.segment_demand_supply: recommendation_sql.SEGMENT_DEMAND_SUPPLY_SQL,
    catalog.stream_product_features: preparation_sql.PRODUCT_FEATURES_SQL,
    shoppers.stream_hourly_demand: shoppers_sql.HOURLY_DEMAND_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    actual = job(spark, any_dir).toArrow()
    expected = run_duckdb(any_dir, SQL_BY_JOB[job])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        merchandising.weekly_top_exposure,
        merchandising.price_history,
        preparation.refresh_features,
        shoppers.stream_hourly_demand,
    ],
    ids=lambda job: job.__name__,
)
def test_time_based_jobs_ignore_session_time_zone(spark, awkward_dir, job):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert_same_rows(
            job(spark, awkward_dir), run_duckdb(awkward_dir, SQL_BY_JOB[job])
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Test every report against hand-computed results for a small synthetic shop."""

import math
import unicodedata
from datetime import date

import pytest

from shelfwise.plans import (
    classification,
    collection,
    merchandising,
    preparation,
    quality,
    recommendation,
    segmentation,
)
from shelfwise.streaming import catalog, shoppers
from tests.awkward_shop import PRODUCT_URL
from tests.helpers import assert_same_rows, timestamp_at, write_tables

HOURS_PER_DAY = 24
NFD_RESPONSE = " " + unicodedata.normalize("NFD", "좋음")
DRY_SKIN_ONE_HOT = (1, 0, 0, 0)
# Only product 1 has complete features. They match the labelled products, except for a price of 30.
PRODUCT_1_FEATURES = ("1", 100, 100, 100, 100, 30.0, *DRY_SKIN_ONE_HOT)
LISTINGS = [
    *[("1", "Toner", "Alpha", 20, 10, timestamp_at(-8 * HOURS_PER_DAY))] * 2,
    ("1", "Toner", " ALPHA", 60, 14, timestamp_at(-1)),
    ("1", "Toner", "alpha", 20, 26, timestamp_at(0)),
    ("2", "Cream", "Beta", None, 5, timestamp_at(-7 * HOURS_PER_DAY)),
    ("2", "Cream", "Alpha ", None, 5, timestamp_at(0)),
    ("3", "Balm", "", 0, None, timestamp_at(1)),
]
ANSWERS = [
    ("1", "발림성", "보통", 100.0, 0, timestamp_at(-HOURS_PER_DAY)),
    ("1", "피부타입", "건성", 100.0, 1, timestamp_at(-HOURS_PER_DAY)),
    ("1", "자극도", "적당함", 100.0, 2, timestamp_at(-HOURS_PER_DAY)),
    ("1", "끈적임", "적당함", 100.0, 3, timestamp_at(-HOURS_PER_DAY)),
    *[("1", "향", "좋음", 50.0, 4, timestamp_at(-HOURS_PER_DAY))] * 2,
    ("1", "향", "좋음", 99.0, 0, timestamp_at(0)),
    ("2", "발색력", "좋음", 100.0, 0, timestamp_at(0)),
    ("2", "향", NFD_RESPONSE, 100.0, 1, timestamp_at(0)),
    ("2", "향", "보통", None, 2, timestamp_at(0)),
    ("9", "향", "몰라", 100.0, 0, timestamp_at(0)),
]
# The labelled products differ only in price, which scales to 0, 0.2, 0.4 and 1.
PRICE_AND_SEGMENT = {"1": (0.0, 0), "2": (20.0, 0), "4": (40.0, 0), "5": (100.0, 1)}
REQUESTS = [
    *[(1, 7, timestamp_at(0.25), 100, 100, 100, 100, 25.0, "건성")] * 2,
    (2, None, timestamp_at(0.75), 100, 100, 100, 100, 105.0, "건성"),
    (3, 7, timestamp_at(1), 100, 100, 100, 100, 35.0, "지성"),
    (4, 8, timestamp_at(1), 101, None, 100, 100, math.nan, None),
]
ALL_COLUMNS = ("*",)

# Maps each job to the columns to compare and the expected rows.
EXPECTED_BY_JOB = {
    collection.listing_urls: (
        ALL_COLUMNS,
        [(1, 1, "u?page=1", 2, 5, "fetched"), (1, 2, "u?page=2", 0, None, "missing")],
    ),
    collection.product_pages_to_fetch: (
        ALL_COLUMNS,
        [
            ("2", PRODUCT_URL + "2", 1, timestamp_at(0)),
            ("3", PRODUCT_URL + "3", 0, timestamp_at(1)),
        ],
    ),
    preparation.join_reviews: (["pdt_id"], [("1",)] * 4 * 7 + [("2",)] * 2 * 3),
    preparation.scored_answers: (
        ["score", "skin_type", "rate"],
        [
            *[(1, None, 100.0)] * 3,
            (None, "a", None),
            *[(2, None, 100.0)] * 2,
            (2, None, 198.0),
        ],
    ),
    preparation.pivot_first: (ALL_COLUMNS, [("1", 100.0, "a", 100.0, 100.0, 100.0)]),
    preparation.head_rows: (ALL_COLUMNS, [(1, *PRODUCT_1_FEATURES)]),
    preparation.refresh_features: (ALL_COLUMNS, [(*PRODUCT_1_FEATURES, "refreshed")]),
    catalog.stream_product_features: (ALL_COLUMNS, [PRODUCT_1_FEATURES]),
    quality.profile_columns: (
        ["frame", "n_rows", "n_non_null"],
        [
            *(("products", 7, n) for n in (7, 7, 7, 5, 6, 7)),
            *(("review_detail", 11, n) for n in (11, 11, 11, 10, 11, 11)),
            *[("pivot_first", 1, 1)] * 6,
        ],
    ),
    quality.align_listings_and_surveys: (
        ALL_COLUMNS,
        [("1", 4, 30.0, 7, 2), ("2", 2, None, 3, 1), ("3", 1, 0.0, None, None)]
        + [("9", None, None, 1, 1)],
    ),
    quality.cleaning_funnel: (
        ALL_COLUMNS,
        [("unlisted", 1, 1), ("no_percent", 1, 1), ("unknown_response", 1, 1)]
        + [("makeup_question", 1, 1), ("no_topic", 0, 0), ("usable", 7, 1)],
    ),
    quality.incomplete_products: (
        ALL_COLUMNS,
        [("2", *[True] * 6), ("3", *[True] * 5, False)],
    ),
    quality.misfiled_makeup: (ALL_COLUMNS, [("2", True, False, False, 2)]),
    quality.unmapped_answers: (
        ALL_COLUMNS,
        [(NFD_RESPONSE, 1, 1, "좋음"), ("몰라", 1, 1, None)],
    ),
    quality.survey_percent_audit: (
        ALL_COLUMNS,
        [
            ("1", timestamp_at(-HOURS_PER_DAY), "향", 1, 0, 50.0),
            ("2", timestamp_at(0), "향", 2, 1, 100.0),
        ],
    ),
    quality.survey_drift: (ALL_COLUMNS, [("1", "scent", 2, 100.0, 198.0, 98.0)]),
    quality.compact_surveys: (
        ALL_COLUMNS,
        [(*row, 2 if row[3] == 50 else 1) for row in set(ANSWERS)],
    ),
    merchandising.price_history: (
        ALL_COLUMNS,
        [
            ("1", timestamp_at(-8 * HOURS_PER_DAY), timestamp_at(-1), 20, 1),
            ("1", timestamp_at(-1), timestamp_at(0), 60, 1),
        ]
        + [("1", timestamp_at(0), None, 20, 1), ("3", timestamp_at(1), None, 0, 1)],
    ),
    merchandising.brand_scorecard: (
        ALL_COLUMNS,
        [("alpha", 2, 31, 1, 100.0, 100.0, 100.0, 100.0, 30.0)],
    ),
    merchandising.exposure_concentration: (
        ALL_COLUMNS,
        [(3, 6, 1.0, 1, 2 * (1 + 2 + 1) / (2 * 3 * 6))],
    ),
    merchandising.weekly_top_exposure: (
        ALL_COLUMNS,
        [
            (date(2025, 3, 10), 1, "1", 1, 1.0, 1),
            *((date(2025, 3, 17), n, str(n), 1, 1 / 2, 3 - n) for n in (1, 2)),
            *((date(2025, 3, 24), n, str(n), 1, 1 / 3, 4 - n) for n in (1, 2, 3)),
        ],
    ),
    merchandising.segment_best_sellers: (
        ALL_COLUMNS,
        [(0, 1, "1", 26, 26 / 31), (0, 2, "2", 5, 5 / 31), (0, 3, "4", 0, 0.0)]
        + [(1, 1, "5", 0, None)],
    ),
    merchandising.review_growth: (
        ALL_COLUMNS,
        [("1", 16, 2.0, 3, 1, 1), ("2", 0, 0.0, 2, 2, 2)],
    ),
    merchandising.exposure_uplift: (
        ALL_COLUMNS,
        [("1", 0, 3, 0.6, 2 / 9, 10 / 27), ("2", 0, 2, 0.4, 2 / 9, 5 / 9)]
        + [("4", 0, 0, 0.0, 2 / 9, None), ("5", 1, 0, 0.0, 1 / 3, None)],
    ),
    segmentation.cluster_assign: (ALL_COLUMNS, [("1", 0, 0.1)]),
    segmentation.segment_migration: (
        ALL_COLUMNS,
        [(0, 0, 1, 1 / 3), (0, -1, 2, 2 / 3), (1, -1, 1, 1.0)],
    ),
    segmentation.segment_silhouette: (
        ALL_COLUMNS,
        [
            ("1", 0, 1, 1 - 0.1),
            ("2", 0, 1, 1 - 0.04 / 0.64),
            ("4", 0, 1, 1 - 0.1 / 0.36),
        ]
        + [("5", 1, 0, 0.0)],
    ),
    classification.minmax_scale: (
        ["pdt_id", "scent", "price"],
        [("1", 0.0, 0.0), ("2", 0.0, 0.2), ("4", 0.0, 0.4), ("5", 0.0, 1.0)],
    ),
    classification.class_weights: (
        ALL_COLUMNS,
        [*((pdt_id, 0, 3, 2 / 3) for pdt_id in "124"), ("5", 1, 1, 2.0)],
    ),
    classification.knn_confusion: (
        ALL_COLUMNS,
        [(0, 0, 3, 1.0, 0.75), (1, 0, 1, 1.0, 0.75)],
    ),
    recommendation.preference_rows: (
        ["request_id", "price", "skintype_a", "skintype_b", "problem"],
        [(1, 25.0, 1, 0, None), (2, 105.0, 1, 0, None), (3, 35.0, 0, 1, None)]
        + [(4, None, None, None, "irritation")],
    ),
    recommendation.predict_cluster_knn: (
        ALL_COLUMNS,
        [(1, 0, 3), (2, 0, 3), (3, 0, 3)],
    ),
    recommendation.closest_products: (
        ALL_COLUMNS,
        [(1, 1, "2", 0.05), (1, 2, "1", 0.25)]
        + [(2, 1, "5", 0.05), (2, 2, "4", 0.65), (2, 3, "2", 0.85), (2, 4, "1", 1.05)],
    ),
    recommendation.preference_filter_counts: (
        ALL_COLUMNS,
        [(1, 2, "1"), (2, 4, "1"), (3, 0, None), (4, 0, None)],
    ),
    recommendation.unmet_demand: (
        ALL_COLUMNS,
        [("a", 0.0, 2, 0, 0.0, 3.0), ("b", 0.0, 1, 1, 1.0, 0.0)],
    ),
    recommendation.segment_demand_supply: (
        ALL_COLUMNS,
        [(0, 3, 2, 1, 2 / 3), (1, 1, 1, 0, 1.0)],
    ),
    shoppers.stream_hourly_demand: (
        ["hour_start", "skin_type", "n_requests", "mean_irritation", "mean_price"],
        [(timestamp_at(0), "a", 2, 100.0, 65.0), (timestamp_at(1), "b", 1, 100.0, 35.0)]
        + [(timestamp_at(1), "unknown", 1, None, None)],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        crawl_plan=[(1, "u", 1, 2), (2, "v", 1, 0)],
        listing_pages=[
            (5, "u?page=1", 1, timestamp_at(0), ""),
            (6, "u?page=1", 1, timestamp_at(1), None),
        ],
        product_pages=[
            (n, f"{PRODUCT_URL}{n}", str(n), timestamp_at(0), html)
            for n, html in ((1, ""), (2, None))
        ],
        products=LISTINGS,
        review_detail=ANSWERS,
        labeled_products=[
            (pdt_id, 100, 100, 100, 100, price, *DRY_SKIN_ONE_HOT, segment)
            for pdt_id, (price, segment) in PRICE_AND_SEGMENT.items()
        ],
        shopper_requests=REQUESTS,
    )


@pytest.mark.parametrize("job", EXPECTED_BY_JOB, ids=lambda job: job.__name__)
def test_report(spark, worked_dir, job):
    columns, expected = EXPECTED_BY_JOB[job]
    assert_same_rows(job(spark, worked_dir).select(*columns), expected)


def test_segment_profiles(spark, worked_dir):
    result_df = segmentation.segment_profiles(spark, worked_dir).filter(
        "feature = 'price'"
    )
    explained_variance = (3 * 20**2 + 60**2) / (40**2 + 20**2 + 0 + 60**2)
    low_price_stats = (0, 3, 20.0, 0.0, 40.0, math.sqrt(800 / 3))
    high_price_stats = (1, 1, 100.0, 100.0, 100.0, 0.0)
    assert_same_rows(
        result_df.drop("feature"),
        [
            (*low_price_stats, explained_variance),
            (*high_price_stats, explained_variance),
        ],
    )


def test_training_drift(spark, worked_dir):
    result_df = classification.training_drift(spark, worked_dir)
    assert_same_rows(
        result_df.filter("feature IN ('price', 'skintype_a')"),
        [
            ("catalog", "price", 1, 30.0, 40.0, 0.0, 0.5),
            ("catalog", "skintype_a", 1, 1.0, 1.0, 0.0, 0.0),
            ("requests", "price", 3, 55.0, 40.0, 1 / 3, 0.5),
            ("requests", "skintype_a", 3, 2 / 3, 1.0, 1 / 3, 1 / 3),
        ],
    )

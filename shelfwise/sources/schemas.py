"""Schemas for the input tables and for the stored tables shared between jobs."""

from shelfwise.vocabulary import FEATURES, SCORES, SKIN_COLUMNS, probability_names

LISTING_FIELDS = "pdt_id string, product_name string, brand_name string, price bigint, review_num bigint"
ANSWER_FIELDS = "review_detailquestion string, response string, response_percent double"
MEASURE_FIELDS = ", ".join([*(f"{name} bigint" for name in SCORES), "price double"])
FEATURE_FIELDS = ", ".join([MEASURE_FIELDS, *(f"{name} int" for name in SKIN_COLUMNS)])
SCALED_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)

LISTINGS_SCHEMA = f"{LISTING_FIELDS}, crawled_at timestamp"
ANSWERS_SCHEMA = (
    f"pdt_id string, {ANSWER_FIELDS}, response_pos int, crawled_at timestamp"
)
FETCHED_LISTINGS_SCHEMA = f"fetch_id bigint, card_pos int, {LISTINGS_SCHEMA}"
FETCHED_ANSWERS_SCHEMA = f"fetch_id bigint, response_pos int, pdt_id string, {ANSWER_FIELDS}, crawled_at timestamp"
REJECTED_PAGES_SCHEMA = (
    "fetch_id bigint, pdt_id string, fetched_at timestamp, reason string"
)
PRODUCT_FEATURES_SCHEMA = f"pdt_id string, {FEATURE_FIELDS}"
PRODUCT_SEGMENTS_SCHEMA = f"{PRODUCT_FEATURES_SCHEMA}, cluster int"
ACCURACIES_SCHEMA = (
    "model string, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double,"
    " place int"
)

# Stored tables available to downstream jobs, and the input tables that fall back to them.
STORED_TABLES = {
    "listings": FETCHED_LISTINGS_SCHEMA,
    "answers": FETCHED_ANSWERS_SCHEMA,
    "features": PRODUCT_FEATURES_SCHEMA,
    "segments": PRODUCT_SEGMENTS_SCHEMA,
    "accuracies": ACCURACIES_SCHEMA,
}
FALLBACK_TABLES = {
    "products": "listings",
    "review_detail": "answers",
    "labeled_products": "segments",
}

INPUT_TABLES = {
    "crawl_plan": "category_id bigint, base_url string, first_page int, last_page int",
    "listing_pages": "fetch_id bigint, url string, page int, fetched_at timestamp, html string",
    "product_pages": (
        "fetch_id bigint, url string, pdt_id string, fetched_at timestamp, html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "products": LISTINGS_SCHEMA,
    "review_detail": ANSWERS_SCHEMA,
    "labeled_products": PRODUCT_SEGMENTS_SCHEMA,
    "shopper_requests": (
        "request_id bigint, shopper_id bigint, requested_at timestamp, "
        f"{MEASURE_FIELDS}, skin_type string"
    ),
}


def probability_fields(n_segments: int) -> str:
    """Return the DDL for a prediction's per-segment probability columns."""
    return ", ".join(f"{name} double" for name in probability_names(n_segments))

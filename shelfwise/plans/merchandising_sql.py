"""DuckDB reference queries for the exact price, brand and exposure reports."""

from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.plans.quality_sql import ASCII_SPACE_SQL
from shelfwise.plans.recommendation_sql import SEGMENT_DEMAND_SUPPLY_SQL

_EXPOSURES_SQL = """
SELECT pdt_id, count(*) AS exposure FROM (SELECT DISTINCT * FROM products) GROUP BY pdt_id
"""

PRICE_HISTORY_SQL = """
WITH observations AS (
    SELECT pdt_id, crawled_at, min(price) AS price FROM products WHERE price IS NOT NULL
    GROUP BY pdt_id, crawled_at
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY pdt_id ORDER BY crawled_at)
            - row_number() OVER (PARTITION BY pdt_id, price ORDER BY crawled_at) AS run
    FROM observations
)
SELECT pdt_id, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY pdt_id ORDER BY min(crawled_at)) AS valid_to,
       price, count(*) AS n_observations
FROM runs GROUP BY pdt_id, price, run
"""

BRAND_SCORECARD_SQL = f"""
WITH listings AS (
    SELECT *, lower(nfc_normalize(trim(brand_name, {ASCII_SPACE_SQL}))) AS spelling FROM products
),
branded AS (
    SELECT pdt_id, coalesce(max(review_num), 0) AS reviews,
           first(spelling ORDER BY crawled_at DESC, spelling) FILTER (spelling <> '') AS brand
    FROM listings GROUP BY pdt_id
)
SELECT brand, count(*) AS n_products, sum(reviews)::BIGINT AS n_reviews, count(price) AS n_scored,
       avg(spreadability) AS mean_spreadability, avg(irritation) AS mean_irritation,
       avg(stickiness) AS mean_stickiness, avg(scent) AS mean_scent, avg(price) AS mean_price
FROM branded LEFT JOIN ({PRODUCT_FEATURES_SQL}) USING (pdt_id)
WHERE brand IS NOT NULL GROUP BY brand
"""

EXPOSURE_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT exposure, row_number() OVER falling AS place,
           sum(exposure) OVER falling - exposure AS ahead,
           count(*) OVER () AS n, sum(exposure) OVER () AS total
    FROM ({_EXPOSURES_SQL}) WINDOW falling AS (ORDER BY exposure DESC, pdt_id)
)
SELECT count(*) AS n_products, coalesce(sum(exposure), 0)::BIGINT AS n_listings,
       sum(exposure) FILTER (place <= 5) / max(total) AS top5_share,
       count(*) FILTER (2 * ahead < total) AS products_for_half,
       sum(exposure * (n + 1 - 2 * place)) / max(n * total) AS gini
FROM ranked
"""

WEEKLY_TOP_EXPOSURE_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(crawled_at)))::DATE AS week_start, pdt_id,
           count(*) AS n_listings
    FROM (SELECT DISTINCT * FROM products) GROUP BY ALL
),
leaders AS (
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY n_listings DESC, pdt_id))::INT
               AS place,
           pdt_id, n_listings, n_listings / sum(n_listings) OVER (PARTITION BY week_start) AS share
    FROM weekly QUALIFY place <= 5
)
SELECT *, (count(*) OVER (PARTITION BY pdt_id ORDER BY week_start))::INT AS weeks_in_top
FROM leaders
"""

SEGMENT_BEST_SELLERS_SQL = """
SELECT cluster,
       (row_number() OVER (PARTITION BY cluster ORDER BY n_reviews DESC, pdt_id))::INT AS place,
       pdt_id, n_reviews,
       n_reviews / nullif(sum(n_reviews) OVER (PARTITION BY cluster), 0) AS review_share
FROM (
    SELECT pdt_id, cluster, coalesce(max(review_num), 0) AS n_reviews
    FROM labeled_products LEFT JOIN products USING (pdt_id) GROUP BY pdt_id, cluster
)
QUALIFY place <= 5
"""

EXPOSURE_UPLIFT_SQL = f"""
WITH demand AS ({SEGMENT_DEMAND_SUPPLY_SQL}),
shares AS (
    SELECT pdt_id, cluster, coalesce(exposure, 0) AS n_listings,
           coalesce(exposure, 0) / sum(exposure) OVER () AS listing_share,
           requests_per_product / (SELECT nullif(sum(n_requests), 0) FROM demand) AS expected_share
    FROM labeled_products LEFT JOIN ({_EXPOSURES_SQL}) USING (pdt_id) JOIN demand USING (cluster)
)
SELECT *, expected_share / nullif(listing_share, 0) AS uplift FROM shares
"""

REVIEW_GROWTH_SQL = f"""
WITH observations AS (
    SELECT pdt_id, epoch_us(crawled_at) AS micros, max(review_num) AS reviews
    FROM products WHERE review_num IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT pdt_id, arg_max(reviews, micros) - arg_min(reviews, micros) AS reviews_gained,
           (max(micros) - min(micros)) / 86400e6 AS days
    FROM observations GROUP BY pdt_id
)
SELECT pdt_id, reviews_gained, reviews_gained / days AS reviews_per_day, exposure AS n_listings,
       rank() OVER (ORDER BY round(reviews_per_day, 9) DESC) AS growth_place,
       rank() OVER (ORDER BY exposure DESC) AS exposure_place
FROM spans JOIN ({_EXPOSURES_SQL}) USING (pdt_id) WHERE days >= 7
"""

"""Brute-force DuckDB reference queries for the deterministic recommendation jobs."""

from shelfwise.plans.segmentation_sql import (
    SCALED_FEATURES_SQL,
    SCALED_PRODUCTS_SQL,
    SEGMENT_CENTRES_SQL,
    SQUARED_DISTANCE_SQL,
)
from shelfwise.vocabulary import FEATURES

_VALIDATED_REQUESTS_SQL = """
SELECT DISTINCT *,
       (skin_type = '건성')::INT AS skintype_a, (skin_type = '지성')::INT AS skintype_b,
       (skin_type = '복합성')::INT AS skintype_c, (skin_type = '민감성')::INT AS skintype_d,
       CASE WHEN spreadability IS NULL THEN 'spreadability'
            WHEN irritation IS NULL THEN 'irritation'
            WHEN stickiness IS NULL THEN 'stickiness'
            WHEN scent IS NULL THEN 'scent'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'price'
            WHEN coalesce(skin_type, '') NOT IN ('건성', '지성', '복합성', '민감성')
                THEN 'skin_type'
       END AS problem
FROM shopper_requests
"""

_SCALED_REQUESTS_SQL = f"""
SELECT request_id, shopper_id, skin_type, price AS won, {SCALED_FEATURES_SQL}
FROM ({_VALIDATED_REQUESTS_SQL}) WHERE problem IS NULL
"""

_SKIN_TYPE_SQL = """
CASE 1 WHEN skintype_a THEN '건성' WHEN skintype_b THEN '지성'
       WHEN skintype_c THEN '복합성' WHEN skintype_d THEN '민감성' END
"""

PREFERENCE_ROWS_SQL = f"""
SELECT request_id,
       {", ".join(f"CASE WHEN problem IS NULL THEN {name} END AS {name}" for name in FEATURES)},
       problem
FROM ({_VALIDATED_REQUESTS_SQL})
"""

PREDICT_CLUSTER_KNN_SQL = f"""
WITH neighbours AS (
    SELECT x.request_id, y.cluster FROM ({_SCALED_REQUESTS_SQL}) x, ({SCALED_PRODUCTS_SQL}) y
    QUALIFY row_number() OVER (
        PARTITION BY x.request_id ORDER BY round({SQUARED_DISTANCE_SQL}, 9), y.pdt_id) <= 5
)
SELECT request_id, cluster, count(*)::INT AS n_votes FROM neighbours GROUP BY request_id, cluster
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, cluster) = 1
"""

CLOSEST_PRODUCTS_SQL = f"""
WITH offers AS (
    SELECT pdt_id, {_SKIN_TYPE_SQL} AS skin_type, price AS won, {SCALED_FEATURES_SQL}
    FROM labeled_products
)
SELECT x.request_id,
       (row_number() OVER (
           PARTITION BY x.request_id ORDER BY round({SQUARED_DISTANCE_SQL}, 9), y.pdt_id
       ))::INT AS place,
       y.pdt_id, sqrt({SQUARED_DISTANCE_SQL}) AS distance
FROM ({_SCALED_REQUESTS_SQL}) x JOIN offers y ON x.skin_type = y.skin_type AND y.won <= x.won
QUALIFY place <= 5
"""

PREFERENCE_FILTER_COUNTS_SQL = f"""
SELECT r.request_id, count(p.pdt_id) AS n_matches,
       first(p.pdt_id ORDER BY p.price, p.pdt_id) AS cheapest_pdt_id
FROM (SELECT DISTINCT * FROM shopper_requests) r LEFT JOIN labeled_products p
  ON coalesce(p.spreadability >= r.spreadability, true)
 AND coalesce(p.irritation >= r.irritation, true)
 AND coalesce(p.stickiness >= r.stickiness, true)
 AND coalesce(p.scent >= r.scent, true)
 AND coalesce(p.price <= r.price OR NOT isfinite(r.price), true)
 AND coalesce({_SKIN_TYPE_SQL} = r.skin_type, true)
GROUP BY r.request_id
"""

UNMET_DEMAND_SQL = f"""
SELECT CASE 1 WHEN skintype_a THEN 'a' WHEN skintype_b THEN 'b'
              WHEN skintype_c THEN 'c' WHEN skintype_d THEN 'd' END AS skin_type,
       floor(price / 10000) * 10000 AS price_from, count(*) AS n_requests,
       count(*) FILTER (n_matches = 0) AS n_unmet, n_unmet / n_requests AS unmet_share,
       avg(n_matches) AS mean_matches
FROM ({_VALIDATED_REQUESTS_SQL}) JOIN ({PREFERENCE_FILTER_COUNTS_SQL}) USING (request_id)
WHERE problem IS NULL GROUP BY 1, 2
"""

NEAREST_SEGMENTS_SQL = f"""
SELECT x.request_id, x.shopper_id,
       (SELECT y.cluster FROM ({SEGMENT_CENTRES_SQL}) y
        ORDER BY {SQUARED_DISTANCE_SQL}, y.cluster LIMIT 1) AS cluster
FROM ({_SCALED_REQUESTS_SQL}) x
"""

SEGMENT_DEMAND_SUPPLY_SQL = f"""
SELECT cluster, n_products, count(request_id) AS n_requests,
       count(DISTINCT shopper_id) AS n_shoppers, n_requests / n_products AS requests_per_product
FROM (SELECT cluster, count(*) AS n_products FROM labeled_products GROUP BY cluster)
LEFT JOIN ({NEAREST_SEGMENTS_SQL}) USING (cluster)
GROUP BY cluster, n_products
"""

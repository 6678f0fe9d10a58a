"""Brute-force DuckDB reference queries for the segmentation jobs that don't fit a model."""

from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.vocabulary import FEATURES

# Min-max scale the nine features using their ranges in labeled_products.
SCALED_FEATURES_SQL = ", ".join(
    f"({name} - (SELECT min({name})::DOUBLE FROM labeled_products)) / (SELECT"
    f" coalesce(nullif(max({name}) - min({name}), 0), 1) FROM labeled_products) AS {name}"
    for name in FEATURES
)

# Squared Euclidean distance between rows x and y.
SQUARED_DISTANCE_SQL = " + ".join(
    f"(x.{n} - y.{n}) * (x.{n} - y.{n})" for n in FEATURES
)

SCALED_PRODUCTS_SQL = (
    f"SELECT pdt_id, {SCALED_FEATURES_SQL}, cluster FROM labeled_products"
)

SEGMENT_CENTRES_SQL = f"""
SELECT cluster, {", ".join(f"avg({name}) AS {name}" for name in FEATURES)}
FROM ({SCALED_PRODUCTS_SQL}) GROUP BY cluster
"""

CLUSTER_ASSIGN_SQL = f"""
SELECT x.pdt_id, nearest.cluster, sqrt(nearest.squared) AS distance
FROM (SELECT pdt_id, {SCALED_FEATURES_SQL} FROM ({PRODUCT_FEATURES_SQL})) x,
     LATERAL (SELECT y.cluster, {SQUARED_DISTANCE_SQL} AS squared
              FROM ({SEGMENT_CENTRES_SQL}) y ORDER BY squared, y.cluster LIMIT 1) nearest
"""

SEGMENT_MIGRATION_SQL = f"""
SELECT *, n_products / sum(n_products) OVER (PARTITION BY old_cluster) AS share
FROM (
    SELECT coalesce(l.cluster, -1) AS old_cluster, coalesce(a.cluster, -1) AS new_cluster,
           count(*) AS n_products
    FROM labeled_products l FULL JOIN ({CLUSTER_ASSIGN_SQL}) a USING (pdt_id) GROUP BY ALL
)
"""

_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT cluster, '{name}' AS feature, {name}::DOUBLE AS x FROM labeled_products"
    for name in FEATURES
)

SEGMENT_PROFILES_SQL = f"""
WITH feature_values AS ({_FEATURE_VALUES}),
overall AS (
    SELECT feature, avg(x) AS mean, var_pop(x) * count(*) AS scatter
    FROM feature_values GROUP BY feature
),
segments AS (
    SELECT cluster, feature, count(*) AS n_products, avg(x) AS mean_value, min(x) AS min_value,
           max(x) AS max_value, stddev_pop(x) AS std_value
    FROM feature_values GROUP BY cluster, feature
)
SELECT segments.*,
       sum(n_products * (mean_value - mean) ^ 2) OVER (PARTITION BY feature) / nullif(scatter, 0)
           AS explained_share
FROM segments JOIN overall USING (feature)
"""

SEGMENT_SILHOUETTE_SQL = f"""
WITH scaled AS ({SCALED_PRODUCTS_SQL}),
means AS (
    SELECT x.pdt_id, x.cluster, y.cluster AS other, avg({SQUARED_DISTANCE_SQL}) AS mean
    FROM scaled x LEFT JOIN scaled y ON x.pdt_id <> y.pdt_id GROUP BY ALL
),
sides AS (
    SELECT pdt_id, cluster, max(mean) FILTER (other = cluster) AS a,
           min(mean) FILTER (other <> cluster) AS b,
           first(other ORDER BY mean, other) FILTER (other <> cluster) AS next_cluster
    FROM means GROUP BY pdt_id, cluster
)
SELECT pdt_id, cluster, next_cluster,
       CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END
           AS silhouette
FROM sides
"""

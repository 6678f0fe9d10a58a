"""Brute-force DuckDB SQL reference implementations of the deterministic classification jobs."""

from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.plans.recommendation_sql import PREFERENCE_ROWS_SQL
from shelfwise.plans.segmentation_sql import SCALED_PRODUCTS_SQL, SQUARED_DISTANCE_SQL
from shelfwise.vocabulary import FEATURES

MINMAX_SCALE_SQL = SCALED_PRODUCTS_SQL

CLASS_WEIGHTS_SQL = """
SELECT pdt_id, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size,
       count(*) OVER () / (count(DISTINCT cluster) OVER () * cluster_size) AS weight
FROM labeled_products
"""

KNN_CONFUSION_SQL = f"""
WITH scaled AS ({SCALED_PRODUCTS_SQL}),
neighbours AS (
    SELECT x.pdt_id, x.cluster, y.cluster AS predicted
    FROM scaled x JOIN scaled y ON x.pdt_id <> y.pdt_id
    QUALIFY row_number() OVER (
        PARTITION BY x.pdt_id ORDER BY round({SQUARED_DISTANCE_SQL}, 9), y.pdt_id) <= 5
),
votes AS (
    SELECT cluster, predicted FROM neighbours GROUP BY pdt_id, cluster, predicted
    QUALIFY row_number() OVER (PARTITION BY pdt_id ORDER BY count(*) DESC, predicted) = 1
)
SELECT cluster, predicted, count(*) AS n_products,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share,
       (SELECT avg((cluster = predicted)::INT) FROM votes) AS accuracy
FROM votes GROUP BY cluster, predicted
"""

_UNNEST_NAMES_SQL = f"unnest({list(FEATURES)}) AS feature"
_UNPIVOT_FEATURES_SQL = (
    f"{_UNNEST_NAMES_SQL}, unnest([{', '.join(FEATURES)}]::DOUBLE[]) AS x"
)

TRAINING_DRIFT_SQL = f"""
WITH populations(population) AS (VALUES ('catalog'), ('requests')),
observed AS (
    SELECT 'catalog' AS population, 1 AS own, {_UNPIVOT_FEATURES_SQL} FROM ({PRODUCT_FEATURES_SQL})
    UNION ALL SELECT 'requests', 1, {_UNPIVOT_FEATURES_SQL} FROM ({PREFERENCE_ROWS_SQL}) WHERE problem IS NULL
    UNION ALL SELECT population, 0, {_UNPIVOT_FEATURES_SQL} FROM labeled_products, populations
),
placed AS (
    SELECT *, x NOT BETWEEN min(x) FILTER (own = 0) OVER whole
                        AND max(x) FILTER (own = 0) OVER whole AS outside,
           sum(own) OVER so_far / nullif(sum(own) OVER whole, 0)
           - sum(1 - own) OVER so_far / nullif(sum(1 - own) OVER whole, 0) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY population, feature),
           so_far AS (PARTITION BY population, feature ORDER BY x)
)
SELECT population, feature, count(*) FILTER (own = 1) AS n_rows,
       avg(x) FILTER (own = 1) AS mean_value, avg(x) FILTER (own = 0) AS training_mean,
       avg(outside::INT) FILTER (own = 1) AS outside_share, max(abs(gap)) AS ks_distance
FROM (SELECT population, {_UNNEST_NAMES_SQL} FROM populations) LEFT JOIN placed USING (population, feature)
GROUP BY population, feature
"""

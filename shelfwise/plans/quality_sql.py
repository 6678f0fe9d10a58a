"""DuckDB reference queries for the data quality jobs."""

from shelfwise.plans.preparation_sql import (
    MEAN_PRICES_SQL,
    PIVOT_FIRST_SQL,
    USABLE_ANSWERS_SQL,
)
from shelfwise.sources.schemas import ANSWERS_SCHEMA, LISTINGS_SCHEMA

ASCII_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_KNOWN_RESPONSES_SQL = """(
    '좋음', '보통', '좋지않음', '순함', '적당함', '자극적임', '없음', '심함',
    '건성', '지성', '복합성', '민감성')"""

_PROFILED_SCHEMAS = {
    "products": LISTINGS_SCHEMA,
    "review_detail": ANSWERS_SCHEMA,
    "pivot_first": (
        "pdt_id string, spreadability double, skin_type string, irritation double,"
        " stickiness double, scent double"
    ),
}

PROFILE_COLUMNS_SQL = f"WITH pivot_first AS ({PIVOT_FIRST_SQL}) " + " UNION ALL ".join(
    f"SELECT '{table}' AS frame, '{name}' AS column_name, {pos} AS column_pos,"
    f" '{dtype}' AS column_type, count(*) AS n_rows, count({name}) AS n_non_null FROM {table}"
    for table, ddl in _PROFILED_SCHEMAS.items()
    for pos, (name, dtype) in enumerate(map(str.split, ddl.split(",")))
)

ALIGN_LISTINGS_AND_SURVEYS_SQL = """
SELECT * FROM
    (SELECT pdt_id, count(*) AS n_listings, avg(price) AS mean_price FROM products GROUP BY pdt_id)
FULL JOIN
    (SELECT pdt_id, count(*) AS n_answers, count(DISTINCT crawled_at) AS n_crawls
     FROM review_detail GROUP BY pdt_id)
USING (pdt_id)
"""

CLEANING_FUNNEL_SQL = f"""
WITH fitting AS (
    SELECT DISTINCT review_detailquestion, response, true AS fits FROM ({USABLE_ANSWERS_SQL})
),
judged AS (
    SELECT pdt_id, CASE
        WHEN pdt_id NOT IN (SELECT pdt_id FROM products) THEN 'unlisted'
        WHEN coalesce(response_percent, 0) = 0 OR NOT isfinite(response_percent) THEN 'no_percent'
        WHEN coalesce(response, '') NOT IN {_KNOWN_RESPONSES_SQL} THEN 'unknown_response'
        WHEN regexp_matches(review_detailquestion, '발색력|피부톤|지속력') THEN 'makeup_question'
        WHEN fits THEN 'usable' ELSE 'no_topic' END AS outcome
    FROM review_detail LEFT JOIN fitting USING (review_detailquestion, response)
),
outcomes AS (
    SELECT unnest(['unlisted', 'no_percent', 'unknown_response', 'makeup_question', 'no_topic',
                   'usable']) AS outcome
)
SELECT outcome, count(pdt_id) AS n_rows, count(DISTINCT pdt_id) AS n_products
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

INCOMPLETE_PRODUCTS_SQL = f"""
SELECT pdt_id, spreadability IS NULL AS no_spreadability, skin_type IS NULL AS no_skin_type,
       irritation IS NULL AS no_irritation, stickiness IS NULL AS no_stickiness,
       scent IS NULL AS no_scent, price IS NULL AS no_price
FROM ({MEAN_PRICES_SQL}) LEFT JOIN ({PIVOT_FIRST_SQL}) USING (pdt_id)
WHERE spreadability + irritation + stickiness + scent + price IS NULL OR skin_type IS NULL
"""

MISFILED_MAKEUP_SQL = """
SELECT pdt_id,
       bool_or(contains(review_detailquestion, '발색력')) AS asks_colour,
       bool_or(contains(review_detailquestion, '피부톤')) AS asks_tone,
       bool_or(contains(review_detailquestion, '지속력')) AS asks_wear,
       (SELECT count(*) FROM products p WHERE p.pdt_id = r.pdt_id) AS n_listings
FROM review_detail r GROUP BY pdt_id HAVING asks_colour OR asks_tone OR asks_wear
"""

UNMAPPED_ANSWERS_SQL = f"""
SELECT response, count(*) AS n_rows, count(DISTINCT pdt_id) AS n_products,
       max(tidied) FILTER (tidied IN {_KNOWN_RESPONSES_SQL}) AS suggestion
FROM (SELECT *, nfc_normalize(trim(response, {ASCII_SPACE_SQL})) AS tidied FROM review_detail)
WHERE response NOT IN {_KNOWN_RESPONSES_SQL} GROUP BY response
"""

SURVEY_PERCENT_AUDIT_SQL = """
SELECT pdt_id, crawled_at, review_detailquestion, count(*) AS n_answers,
       count(*) - count(*) FILTER (response_percent BETWEEN 0 AND 100) AS n_bad,
       coalesce(sum(response_percent) FILTER (response_percent BETWEEN 0 AND 100), 0)
           AS total_percent
FROM (SELECT DISTINCT * FROM review_detail WHERE review_detailquestion IS NOT NULL)
GROUP BY ALL HAVING n_bad > 0 OR total_percent NOT BETWEEN 98 AND 102
"""

SURVEY_DRIFT_SQL = f"""
WITH crawls AS (
    SELECT pdt_id, topic, crawled_at, first(rate ORDER BY response_pos, rate) AS rate
    FROM ({USABLE_ANSWERS_SQL}) WHERE topic <> 'skin_type' GROUP BY pdt_id, topic, crawled_at
)
SELECT pdt_id, topic, count(*) AS n_crawls, arg_min(rate, crawled_at) AS earliest_value,
       arg_max(rate, crawled_at) AS latest_value, latest_value - earliest_value AS drift
FROM crawls GROUP BY pdt_id, topic HAVING n_crawls > 1
"""

COMPACT_SURVEYS_SQL = "SELECT *, count(*) AS n_copies FROM review_detail GROUP BY ALL"

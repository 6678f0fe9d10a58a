"""DuckDB reference queries for the feature preparation jobs."""

JOIN_REVIEWS_SQL = """
SELECT pdt_id, product_name, brand_name, price, review_num,
       review_detailquestion, response, response_percent
FROM products JOIN review_detail USING (pdt_id)
"""

SCORED_ANSWERS_SQL = """
SELECT *, score * response_percent AS rate
FROM (
    SELECT *,
           CASE WHEN response IN ('좋음', '순함', '없음') THEN 2
                WHEN response IN ('보통', '적당함') THEN 1
                WHEN response IN ('좋지않음', '자극적임', '심함') THEN 0 END AS score,
           CASE response WHEN '건성' THEN 'a' WHEN '지성' THEN 'b'
                         WHEN '복합성' THEN 'c' WHEN '민감성' THEN 'd' END AS skin_type
    FROM review_detail
)
WHERE (score IS NOT NULL OR skin_type IS NOT NULL)
  AND isfinite(response_percent) AND response_percent <> 0
  AND NOT regexp_matches(review_detailquestion, '발색력|피부톤|지속력')
"""

USABLE_ANSWERS_SQL = f"""
SELECT * FROM (
    SELECT *, CASE WHEN contains(review_detailquestion, '발림성') THEN 'spreadability'
                   WHEN contains(review_detailquestion, '피부타입') THEN 'skin_type'
                   WHEN contains(review_detailquestion, '자극도') THEN 'irritation'
                   WHEN contains(review_detailquestion, '끈적임') THEN 'stickiness'
                   WHEN contains(review_detailquestion, '향') THEN 'scent' END AS topic
    FROM ({SCORED_ANSWERS_SQL})
)
WHERE (topic = 'skin_type') = (skin_type IS NOT NULL)
"""

PIVOT_FIRST_SQL = f"""
SELECT pdt_id,
       max(rate) FILTER (topic = 'spreadability') AS spreadability,
       max(skin_type) AS skin_type,
       max(rate) FILTER (topic = 'irritation') AS irritation,
       max(rate) FILTER (topic = 'stickiness') AS stickiness,
       max(rate) FILTER (topic = 'scent') AS scent
FROM (
    SELECT * FROM ({USABLE_ANSWERS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY pdt_id, topic ORDER BY crawled_at, response_pos, rate, skin_type) = 1
)
GROUP BY pdt_id
"""

MEAN_PRICES_SQL = "SELECT pdt_id, avg(price) AS price FROM products GROUP BY pdt_id"

_ENCODE_TOPIC_VALUES_SQL = f"""
SELECT pdt_id, trunc(spreadability)::BIGINT AS spreadability,
       trunc(irritation)::BIGINT AS irritation, trunc(stickiness)::BIGINT AS stickiness,
       trunc(scent)::BIGINT AS scent, price,
       (skin_type = 'a')::INT AS skintype_a, (skin_type = 'b')::INT AS skintype_b,
       (skin_type = 'c')::INT AS skintype_c, (skin_type = 'd')::INT AS skintype_d
FROM topic_values JOIN ({MEAN_PRICES_SQL}) USING (pdt_id)
WHERE spreadability + irritation + stickiness + scent + price IS NOT NULL AND skin_type IS NOT NULL
"""

PRODUCT_FEATURES_SQL = (
    f"WITH topic_values AS ({PIVOT_FIRST_SQL}) {_ENCODE_TOPIC_VALUES_SQL}"
)

PRODUCT_FEATURES_TOTAL_SQL = f"""
WITH newest AS (SELECT pdt_id, max(crawled_at) AS crawled_at FROM review_detail GROUP BY pdt_id),
responses AS (
    SELECT pdt_id, topic, response, score, skin_type, max(response_percent) AS share
    FROM ({USABLE_ANSWERS_SQL}) JOIN newest USING (pdt_id, crawled_at) GROUP BY ALL
),
topic_values AS (
    SELECT pdt_id,
           sum(score * share) FILTER (topic = 'spreadability') AS spreadability,
           sum(score * share) FILTER (topic = 'irritation') AS irritation,
           sum(score * share) FILTER (topic = 'stickiness') AS stickiness,
           sum(score * share) FILTER (topic = 'scent') AS scent,
           first(skin_type ORDER BY share DESC, skin_type) FILTER (topic = 'skin_type') AS skin_type
    FROM responses GROUP BY pdt_id
)
{_ENCODE_TOPIC_VALUES_SQL}
"""

HEAD_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY pdt_id))::INT AS row_no, *
FROM ({PRODUCT_FEATURES_SQL}) ORDER BY pdt_id LIMIT 20
"""

REFRESH_FEATURES_SQL = f"""
WITH cutoff AS (SELECT epoch_us(TIMESTAMP '2025-03-24') AS moment),
first_build AS (
    SELECT pdt_id FROM ({USABLE_ANSWERS_SQL}) WHERE epoch_us(crawled_at) < (FROM cutoff)
    GROUP BY pdt_id HAVING count(DISTINCT topic) = 5
    INTERSECT
    SELECT pdt_id FROM products WHERE epoch_us(crawled_at) < (FROM cutoff) AND price IS NOT NULL
),
touched AS (
    SELECT pdt_id FROM products WHERE epoch_us(crawled_at) >= (FROM cutoff)
    UNION SELECT pdt_id FROM review_detail WHERE epoch_us(crawled_at) >= (FROM cutoff)
)
SELECT *, CASE WHEN pdt_id NOT IN (FROM first_build) THEN 'inserted'
               WHEN pdt_id IN (FROM touched) THEN 'refreshed' ELSE 'kept' END AS outcome
FROM ({PRODUCT_FEATURES_SQL})
"""

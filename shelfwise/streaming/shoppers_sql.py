"""DuckDB reference query for the final output of the hourly demand stream."""

HOURLY_DEMAND_SQL = """
SELECT requested_at - to_microseconds(epoch_us(requested_at) % 3600000000) AS hour_start,
       CASE skin_type WHEN '건성' THEN 'a' WHEN '지성' THEN 'b'
                      WHEN '복합성' THEN 'c' WHEN '민감성' THEN 'd' ELSE 'unknown' END AS skin_type,
       count(*) AS n_requests, avg(spreadability) AS mean_spreadability,
       avg(irritation) AS mean_irritation, avg(stickiness) AS mean_stickiness,
       avg(scent) AS mean_scent, avg(price) FILTER (isfinite(price)) AS mean_price
FROM (SELECT DISTINCT * FROM shopper_requests) GROUP BY 1, 2
"""

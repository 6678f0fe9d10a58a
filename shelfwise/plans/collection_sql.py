"""DuckDB SQL reference implementations of the crawl status jobs."""

LISTING_URLS_SQL = """
WITH planned AS (
    SELECT category_id, base_url, unnest(generate_series(first_page, last_page))::INT AS page
    FROM crawl_plan
)
SELECT p.category_id, p.page, p.base_url || '?page=' || p.page AS url,
       count(f.fetch_id) AS n_fetches,
       last(f.fetch_id ORDER BY f.fetched_at, f.fetch_id) FILTER (f.html IS NOT NULL) AS fetch_id,
       CASE WHEN count(f.html) > 0 THEN 'fetched'
            WHEN count(f.fetch_id) > 0 THEN 'failed' ELSE 'missing' END AS status
FROM planned p LEFT JOIN listing_pages f ON f.url = p.base_url || '?page=' || p.page
GROUP BY p.category_id, p.page, p.base_url
"""

PRODUCT_PAGES_TO_FETCH_SQL = """
WITH listed AS (
    SELECT pdt_id, 'https://shop.example/Product/' || pdt_id AS url,
           max(crawled_at) AS last_listed_at
    FROM products GROUP BY pdt_id
)
SELECT l.pdt_id, l.url, count(f.fetch_id) AS n_failed, l.last_listed_at
FROM listed l LEFT JOIN product_pages f ON f.url = l.url
GROUP BY ALL HAVING count(f.html) = 0
"""

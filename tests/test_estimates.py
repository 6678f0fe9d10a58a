"""Test that approximate reports stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators.exposure import frequent_products
from shelfwise.plans import merchandising


def read_listings(data_dir):
    return pd.read_parquet(f"{data_dir}/products.parquet")


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    prices = (
        read_listings(data_dir).dropna(subset="price").groupby("brand_name")["price"]
    )
    result = merchandising.brand_price_quantiles_approx(spark, data_dir).collect()
    assert {row.brand_name: row.n_listings for row in result} == prices.size().to_dict()
    for brand, n_listings, *quartiles in result:
        brand_prices = prices.get_group(brand).to_numpy()
        for quantile, value in zip([0.25, 0.5, 0.75], quartiles, strict=True):
            assert (
                value in brand_prices
                and (brand_prices < value).sum() <= (quantile + 0.01) * n_listings
            )
            assert (brand_prices <= value).sum() >= np.floor(
                (quantile - 0.01) * n_listings
            )


def test_reach_is_within_five_percent(spark, data_dir):
    listings = read_listings(data_dir)
    dates = listings["crawled_at"].dt.date
    result = merchandising.daily_reach_approx(spark, data_dir).collect()
    assert {
        row.crawl_date: row.n_listings for row in result
    } == dates.value_counts().to_dict()
    for date, _, *estimates in result:
        for lookback_days, estimate in zip([0, 6, 10_000], estimates, strict=True):
            exact = listings["pdt_id"][
                dates.between(date - timedelta(lookback_days), date)
            ].nunique()
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequency_estimates(estimates, ids):
    counts, n_rows = ids.value_counts(), len(ids)
    assert set(counts.index[counts >= 0.005 * n_rows]) <= set(estimates)
    for pdt_id, estimate in estimates.items():
        assert counts[pdt_id] >= 0.004 * n_rows
        assert abs(estimate - counts[pdt_id]) <= 0.001 * n_rows


def test_overexposed_products(spark, data_dir):
    estimates = dict(
        merchandising.overexposed_products_approx(spark, data_dir).collect()
    )
    assert_frequency_estimates(estimates, read_listings(data_dir)["pdt_id"])


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    pdt_id_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just in'
                     WHEN id % 780 IN (5, 7, 8) THEN 'just out' ELSE string(id) END AS pdt_id"""
    listings_df = spark.range(0, 600_000, numPartitions=20).selectExpr(pdt_id_expr)
    estimates = dict(frequent_products(listings_df, 0.0045).collect())
    assert set(estimates) == {"hot", "just in"}
    assert_frequency_estimates(estimates, listings_df.toPandas()["pdt_id"])


def test_small_min_share_increases_sketch_size_or_raises(spark):
    pdt_id_expr = "IF(id % 3 = 0, 'often ' || (id % 3000), string(id)) AS pdt_id"
    listings_df = spark.range(0, 600_000, numPartitions=4).selectExpr(pdt_id_expr)
    estimates = dict(frequent_products(listings_df, 0.0001).collect())
    assert len(estimates) == 1_000 and all(
        abs(n - 200) <= 6 for n in estimates.values()
    )
    with pytest.raises(ValueError, match="min_share"):
        frequent_products(listings_df, 0.00001)

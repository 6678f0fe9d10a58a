"""Reports on prices, brands and the distribution of product exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import exposure, growth, prices
from shelfwise.operators.features import build_features
from shelfwise.plans.preparation import read_listings_and_answers
from shelfwise.plans.recommendation import recommend_products, segment_demand_supply
from shelfwise.sources.inputs import read_table


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's constant-price periods from its listing history."""
    return prices.build_price_periods(read_table(spark, data_dir, "products"))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands by product count, review volume, survey scores and price."""
    listings, answers = read_listings_and_answers(spark, data_dir)
    return prices.compare_brands(listings, build_features(listings, answers))


def brand_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per brand, for setting the price filter's bands."""
    return prices.brand_price_quartiles(read_table(spark, data_dir, "products"))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how concentrated listings are among the top products."""
    return exposure.compute_concentration(
        exposure.count_exposures(read_table(spark, data_dir, "products"))
    )


def weekly_top_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's five most listed products and their cumulative weeks in the top five."""
    return exposure.weekly_top_products(read_table(spark, data_dir, "products"))


def segment_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's five most reviewed products and their share of its reviews."""
    return exposure.most_reviewed_products(
        read_table(spark, data_dir, "labeled_products"),
        read_table(spark, data_dir, "products"),
    )


def daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of listed products per day, per trailing week and to date."""
    return exposure.daily_reach(read_table(spark, data_dir, "products"))


def overexposed_products_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find products with a high share of all listings (heavy hitters), with approximate counts.

    The share error is at most a tenth of ``min_share``, so by default every product with 0.5% of
    the listings is reported and none with under 0.4%. A ``min_share`` below 0.000027 is rejected.
    """
    return exposure.frequent_products(
        read_table(spark, data_dir, "products"), min_share
    )


def review_growth(
    spark: SparkSession, data_dir: str, min_days: float = 7.0
) -> DataFrame:
    """Rank products by reviews gained per day and by exposure, to identify underexposed ones.

    Only products whose first and last review counts are at least ``min_days`` apart are included.
    Tied products get the same rank.
    """
    return growth.review_growth(read_table(spark, data_dir, "products"), min_days)


def exposure_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's expected exposure uplift under random recommendations."""
    return exposure.recommendation_uplift(
        read_table(spark, data_dir, "labeled_products"),
        read_table(spark, data_dir, "products"),
        segment_demand_supply(spark, data_dir),
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compare listings and recommendations by labelled catalog coverage and exposure evenness."""
    labelled = read_table(spark, data_dir, "labeled_products")
    channels = {
        "listings": read_table(spark, data_dir, "products"),
        "recommendations": recommend_products(spark, data_dir, seed=seed).filter(
            "valid"
        ),
    }
    listed_coverage, recommended_coverage = (
        exposure.catalog_coverage(
            labelled, exposure.count_exposures(impressions)
        ).select(F.lit(channel).alias("channel"), "*")
        for channel, impressions in channels.items()
    )
    return listed_coverage.unionByName(recommended_coverage)

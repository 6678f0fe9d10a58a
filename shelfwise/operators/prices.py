"""Compute product price history and per-brand statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day_number
from shelfwise.functions.text import normalize_nfc, strip_space
from shelfwise.vocabulary import MEASURES

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _daily_price_periods(listings: DataFrame) -> DataFrame:
    """Return constant-price periods per product and day; each day's last has a null ``valid_to``."""
    observations_df = (
        listings.filter(F.isnotnull("price"))
        .groupBy("pdt_id", F.col("crawled_at").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumn("day", utc_day_number(F.col("valid_from")))
    )
    day_window = Window.partitionBy("pdt_id", "day").orderBy("valid_from")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts_df = observations_df.withColumns(
        {
            "nth": F.row_number().over(day_window),
            "past_last": F.count("*").over(full_day_window) + 1,
            "unchanged": F.col("price").eqNullSafe(F.lag("price").over(day_window)),
        }
    ).filter(~F.col("unchanged"))
    return period_starts_df.select(
        "pdt_id",
        "valid_from",
        F.lead("valid_from").over(day_window).alias("valid_to"),
        "price",
        (F.coalesce(F.lead("nth").over(day_window), "past_last") - F.col("nth")).alias(
            "n_observations"
        ),
        (F.col("nth") == 1).alias("opens_day"),
    )


def build_price_periods(listings: DataFrame) -> DataFrame:
    """Collapse each product's consecutive observations with the same minimum price into one row.

    A window over a product's full history would put all rows for a hot key in one task. Periods
    are therefore computed per day, and only each day's first and last are merged across days.
    """
    is_day_boundary = F.col("opens_day") | F.isnull("valid_to")
    # A day's interior periods are already final; keying by start time isolates each in its own window.
    daily_df = _daily_price_periods(listings).withColumn(
        "alone", F.when(~is_day_boundary, F.col("valid_from"))
    )
    history_window = Window.partitionBy("pdt_id", "alone").orderBy("valid_from")
    is_continuation = F.col("opens_day") & F.col("price").eqNullSafe(
        F.lag("price").over(history_window)
    )
    numbered_df = daily_df.withColumns(
        {
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(history_window)
            ),
            "is_new": ~is_continuation,
        }
    ).withColumn("period", F.count_if("is_new").over(history_window))
    periods_df = numbered_df.groupBy("pdt_id", "alone", "period").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.min("price").alias("price"),
        F.sum("n_observations").alias("n_observations"),
    )
    return periods_df.drop("alone", "period")


def brand_price_quartiles(listings: DataFrame) -> DataFrame:
    """Estimate price quartiles per raw brand name using mergeable, bounded-size sketches."""
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        listings.filter(F.isnotnull("brand_name") & F.isnotnull("price"))
        .groupBy("brand_name")
        .agg(
            F.count("*").alias("n_listings"),
            *(quartiles[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])),
        )
    )


def product_brands(listings: DataFrame) -> DataFrame:
    """Return each product's review count and latest brand (trimmed, NFC-normalized, lowercased)."""
    trimmed_brand = F.nullif(strip_space(F.col("brand_name")), F.lit(""))
    variants_df = listings.groupBy("pdt_id", trimmed_brand.alias("brand")).agg(
        (-F.unix_micros(F.max("crawled_at"))).alias("age"),
        F.max("review_num").alias("n_reviews"),
    )
    normalized_df = variants_df.withColumn(
        "brand", F.lower(normalize_nfc(F.col("brand")))
    )
    latest = F.min(F.when(F.isnotnull("brand"), F.struct("age", "brand")))
    products = normalized_df.groupBy("pdt_id").agg(
        latest["brand"].alias("brand"),
        F.coalesce(F.max("n_reviews"), F.lit(0)).alias("n_reviews"),
    )
    return products.filter(F.isnotnull("brand"))


def compare_brands(listings: DataFrame, features: DataFrame) -> DataFrame:
    """Return each brand's product count, review count, mean scores and mean price.

    The means cover only products that have features.
    """
    return (
        product_brands(listings)
        .join(features, "pdt_id", "left")
        .groupBy("brand")
        .agg(
            F.count("*").alias("n_products"),
            F.try_sum("n_reviews").alias("n_reviews"),
            F.count("price").alias("n_scored"),
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
        )
    )

"""Measure review growth over time, the only proxy for sales available in crawl data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import SECONDS_PER_DAY
from shelfwise.operators.numbering import add_running_offset
from shelfwise.operators.skew import lookup_join
from shelfwise.session import checkpoint_frame

RATE_DECIMALS = 9


def _with_rank(
    products: DataFrame, reference_df: DataFrame, metric: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 plus the number of ``reference_df`` rows with a higher ``metric``.

    Only distinct values are ranked, in parallel, and the ranks are attached with a salted join.
    """
    sort_key = (0 - metric).alias("level")
    offsets_df = add_running_offset(
        reference_df.groupBy(sort_key).count(), ["level"], F.col("count"), "n_above"
    )
    ranks_df = offsets_df.select("level", (F.col("n_above") + 1).alias(output_col))
    return lookup_join(
        products.select("*", sort_key), ranks_df, ["level"], ["pdt_id"]
    ).drop("level")


def review_growth(listings: DataFrame, min_days: float) -> DataFrame:
    """Rank products whose review counts span at least ``min_days`` by growth and by exposure.

    Timestamp ties resolve to the highest count. Rows written twice by a rerun are deduplicated.
    """
    timestamp = F.unix_micros("crawled_at").alias("at")
    review_count = F.col("review_num")
    # Bitwise NOT makes the highest count sort first and cannot overflow.
    earliest = F.min(
        F.when(
            review_count.isNotNull(),
            F.struct(timestamp, F.bitwise_not(review_count), review_count),
        )
    )
    latest = F.max(F.when(review_count.isNotNull(), F.struct(timestamp, review_count)))
    days = (latest["at"] - earliest["at"]) / (SECONDS_PER_DAY * 1_000_000)
    reviews_gained = F.try_subtract(latest["review_num"], earliest["review_num"])
    metrics_df = (
        listings.distinct()
        .groupBy("pdt_id")
        .agg(
            reviews_gained.alias("reviews_gained"),
            F.try_divide(reviews_gained, days).alias("reviews_per_day"),
            F.count("*").alias("n_listings"),
            days.alias("days"),
        )
    )
    is_eligible = (F.col("days") >= min_days) & F.isnotnull("reviews_per_day")
    eligible_df = checkpoint_frame(metrics_df.filter(is_eligible).drop("days"))
    ranked_df = _with_rank(
        eligible_df,
        eligible_df,
        F.round("reviews_per_day", RATE_DECIMALS),
        "growth_place",
    )
    return _with_rank(
        checkpoint_frame(ranked_df), eligible_df, F.col("n_listings"), "exposure_place"
    )

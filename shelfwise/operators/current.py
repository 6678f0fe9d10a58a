"""Each product's current listing and survey, and incremental updates from a new crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extraction import accepted_answers, is_answered
from shelfwise.operators.skew import lookup_join

# Sort keys for ranking a product's listings, in priority order (descending, nulls last).
LISTING_RANK = ("crawled_at", "review_num", "price", "product_name", "brand_name")


def get_top_listings(listings: DataFrame) -> DataFrame:
    """Return each product's highest-ranked listing, with all its fields."""
    top_listings = listings.groupBy("pdt_id").agg(
        F.max(F.struct(*LISTING_RANK)).alias("top")
    )
    return top_listings.select("pdt_id", "top.*")


def get_listing_upserts(catalog: DataFrame, cards: DataFrame) -> DataFrame:
    """Return upserts for ``catalog``: new products, and cards that outrank the stored listing."""
    stored = catalog.select("pdt_id", F.struct(*LISTING_RANK).alias("stored"))
    is_new = F.isnull("stored")
    return (
        get_top_listings(cards)
        .join(stored, "pdt_id", "left")
        .filter(is_new | (F.struct(*LISTING_RANK) > F.col("stored")))
        .withColumn("outcome", F.when(is_new, "inserted").otherwise("updated"))
        .drop("stored")
    )


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Return distinct rows from each product's latest crawl. ``answers`` must be a table scan."""
    latest = answers.groupBy("pdt_id").agg(F.max("crawled_at").alias("crawled_at"))
    row_id = F.monotonically_increasing_id()
    return lookup_join(
        answers, latest, latest.columns, [row_id], "left_semi"
    ).distinct()


def get_latest_fetches(surveys: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each product's latest ``extract_surveys`` row. Also supports streaming DataFrames."""
    fetch = F.struct("fetch_id", "fetched_at", "answers", "reason")
    latest = F.max_by(fetch, F.struct("fetched_at", "fetch_id")).alias("newest")
    return (
        surveys.groupBy("pdt_id", *extra_keys).agg(latest).select("pdt_id", "newest.*")
    )


def get_survey_updates(stored: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the answers from fetched surveys that are newer than any stored for the product."""
    last_crawls = stored.groupBy("pdt_id").agg(F.max("crawled_at").alias("stored_at"))
    fetches = get_latest_fetches(surveys.filter(is_answered())).join(
        last_crawls, "pdt_id", "left"
    )
    is_newer = F.isnull("stored_at") | (F.col("fetched_at") > F.col("stored_at"))
    return accepted_answers(fetches.filter(is_newer))

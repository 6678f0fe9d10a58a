"""Crawl plan expansion and coverage checks against stored fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extraction import (
    extract_product_ids,
    extract_surveys,
    is_answered,
)
from shelfwise.operators.numbering import add_running_offset
from shelfwise.operators.skew import lookup_join
from shelfwise.session import checkpoint_frame
from shelfwise.shop import Shop


def product_url(shop: Shop) -> Column:
    """Build the product page URL from ``pdt_id``."""
    return F.concat(F.lit(shop.product_url_prefix), "pdt_id").alias("url")


def expand_crawl_plan(crawl_plan: DataFrame, shop: Shop) -> DataFrame:
    """Explode each category's page range into one row per page, with its ``url``."""
    pages = crawl_plan.filter(F.col("first_page") <= F.col("last_page")).withColumn(
        "page", F.explode(F.sequence("first_page", "last_page"))
    )
    url = F.concat("base_url", F.lit(shop.page_parameter), F.col("page").cast("string"))
    return pages.select("category_id", "page", url.alias("url"))


def with_fetch_status(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each URL's ``n_fetches``, latest successful ``fetch_id`` and ``status``.

    Fetches are aggregated to one row per URL first, which avoids shuffling HTML and join skew.
    """
    successful_fetch = F.when(F.isnotnull("html"), F.struct("fetched_at", "fetch_id"))
    fetches = pages.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        F.max(successful_fetch)["fetch_id"].alias("fetch_id"),
    )
    status = (
        F.when(F.isnotnull("fetch_id"), "fetched")
        .when(F.isnotnull("n_fetches"), "failed")
        .otherwise("missing")
    )
    return urls.join(fetches, "url", "left").select(
        *urls.columns,
        F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
        "fetch_id",
        status.alias("status"),
    )


def join_latest_pages(urls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Left join each URL to its latest parsed page, preferring pages not marked ``failed``.

    Deduplicating after parsing adds a little work, but reads the HTML once and never shuffles it.
    """
    fields = F.struct(*parsed.drop(*urls.columns).columns)
    latest = F.max_by(
        fields, F.struct(~F.col("failed"), "fetched_at", "fetch_id")
    ).alias("page")
    return urls.join(parsed.groupBy("url").agg(latest), "url", "left").select(
        *urls.columns, "page.*"
    )


def exclude_loaded_fetches(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the rows of the cached ``parsed`` whose ``fetch_id`` is not in ``loaded``.

    The ID range filter is pushed down, so most files from earlier fetches are skipped.
    """
    min_id, max_id = parsed.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    in_range = loaded.filter(F.col("fetch_id").between(F.lit(min_id), F.lit(max_id)))
    return parsed.join(in_range.select("fetch_id").distinct(), "fetch_id", "left_anti")


def unfetched_products(
    listings: DataFrame, product_pages: DataFrame, shop: Shop
) -> DataFrame:
    """Return listed products whose page was never fetched successfully."""
    products = listings.groupBy("pdt_id").agg(
        F.max("crawled_at").alias("last_listed_at")
    )
    fetch_status = with_fetch_status(
        products.withColumn("url", product_url(shop)), product_pages
    )
    return fetch_status.filter(F.isnull("fetch_id")).select(
        "pdt_id", "url", F.col("n_fetches").alias("n_failed"), "last_listed_at"
    )


def product_crawl_order(listing_pages: DataFrame, shop: Shop) -> DataFrame:
    """Return the URL of every product card, numbered by ``seq`` in discovery order."""
    pages = extract_product_ids(
        listing_pages.select("fetched_at", "fetch_id", "html"), shop
    )
    numbered = add_running_offset(
        pages, ["fetched_at", "fetch_id"], F.size("products"), "first_seq"
    )
    cards = numbered.select(
        "first_seq", "fetch_id", F.posexplode("products").alias("nth", "card")
    )
    seq = (F.col("first_seq") + F.col("nth")).alias("seq")
    return cards.select(seq, "fetch_id", "card.*").withColumn("url", product_url(shop))


def rejected_fetches(product_pages: DataFrame, shop: Shop) -> DataFrame:
    """Return rejected fetches, marked ``recovered`` if a later fetch of the product had answers."""
    surveys = extract_surveys(product_pages, shop).withColumn("useful", is_answered())
    outcomes = checkpoint_frame(
        surveys.select("fetch_id", "pdt_id", "fetched_at", "reason", "useful")
    )
    last_answered = (
        outcomes.filter("useful")
        .groupBy("pdt_id")
        .agg(F.max("fetched_at").alias("answered_at"))
    )
    rejected = outcomes.filter(F.isnotnull("reason"))
    is_recovered = F.coalesce(F.col("answered_at") > F.col("fetched_at"), F.lit(False))
    return lookup_join(rejected, last_answered, ["pdt_id"], row_id=["fetch_id"]).select(
        "fetch_id", "pdt_id", "reason", is_recovered.alias("recovered")
    )

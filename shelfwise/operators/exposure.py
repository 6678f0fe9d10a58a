"""Metrics for the distribution of listing exposure across products.

Every metric starts from counts aggregated map-side to avoid skew, so a best seller with a third of
all listings costs no more than any other product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day_number, utc_week_start

TOP_PRODUCTS = 5
# HyperLogLog reach sketches use 2 ** 14 registers, for a standard error below 1%.
REACH_SKETCH_BITS = 14
# A frequent-items sketch with n entries has a count error below SKETCH_ERROR / n of all rows.
SKETCH_ERROR = 2.7
# Maximum sketch size supported by Spark.
MAX_TRACKED_PRODUCTS = 1_000_000
# Number of intermediate groups for merging per-partition sketches before the final merge.
SKETCH_GROUPS = 256


def count_exposures(listings: DataFrame) -> DataFrame:
    """Compute ``n_listings`` per product, ignoring duplicate rows written by reruns."""
    return listings.distinct().groupBy("pdt_id").agg(F.count("*").alias("n_listings"))


def compute_concentration(products: DataFrame) -> DataFrame:
    """Return one row: top products' share, product count covering half of listings, and Gini index.

    ``products`` holds ``n_listings`` per product. Products are never sorted or self-joined: the
    window runs over distinct exposure values, of which n listings yield at most about sqrt(2n).
    """
    histogram = products.groupBy(F.col("n_listings").alias("level")).count()
    desc_window = Window.orderBy(F.desc("level"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exposure, count = F.col("level"), F.col("count")
    ranked = histogram.withColumns(
        {
            "above": F.sum(count).over(desc_window) - count,
            "below": F.sum(count).over(full_window) - F.sum(count).over(desc_window),
            "listings_above": F.sum(exposure * count).over(desc_window)
            - exposure * count,
            "half": F.sum(exposure * count).over(full_window) / 2,
        }
    )

    def clamp_to_count(n_needed: Column) -> Column:
        return F.greatest(F.lit(0), F.least(count, n_needed))

    n_products = F.sum(count)
    n_listings = F.sum(exposure * count)
    n_in_top = clamp_to_count(TOP_PRODUCTS - F.col("above"))
    n_for_half = clamp_to_count(
        F.expr("ceil((half - listings_above) / greatest(level, 1))")
    )
    gini_terms = (exposure * count).cast("double") * (F.col("below") - F.col("above"))
    return ranked.agg(
        F.coalesce(n_products, F.lit(0)).alias("n_products"),
        F.coalesce(n_listings, F.lit(0)).alias("n_listings"),
        F.try_divide(F.sum(n_in_top * exposure), n_listings).alias("top5_share"),
        F.coalesce(F.sum(n_for_half), F.lit(0)).alias("products_for_half"),
        F.try_divide(F.sum(gini_terms) / n_products, n_listings).alias("gini"),
    )


def catalog_coverage(catalog: DataFrame, exposures: DataFrame) -> DataFrame:
    """Apply ``compute_concentration`` to the full catalog, including products never shown."""
    products = (
        catalog.select("pdt_id")
        .join(exposures, "pdt_id", "left")
        .fillna({"n_listings": 0})
    )
    n_shown = products.agg(F.count_if(F.col("n_listings") > 0)).scalar()
    return compute_concentration(products).select(
        "n_products",
        n_shown.alias("n_shown"),
        F.col("n_listings").alias("n_showings"),
        "top5_share",
        "products_for_half",
        "gini",
    )


def top_products_by_group(
    df: DataFrame, group_col: str, metric_col: str, share_col: str
) -> DataFrame:
    """Return each group's top products by ``metric_col``, with rank (``place``) and group share.

    Spark limits each group to its top rows map-side, before the window's shuffle.
    """
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(metric_col), "pdt_id")
    ranked = df.withColumn("place", F.row_number().over(rank_window))
    totals = df.groupBy(group_col).agg(
        F.sum(F.col(metric_col).cast("double")).alias("total")
    )
    top_products = ranked.filter(F.col("place") <= TOP_PRODUCTS).join(
        totals, group_col, "left"
    )
    share = F.try_divide(metric_col, "total").alias(share_col)
    return top_products.select(group_col, "place", "pdt_id", metric_col, share)


def weekly_top_products(listings: DataFrame) -> DataFrame:
    """Return each week's most listed products, with a running count of their weeks in the top."""
    week = utc_week_start(F.col("crawled_at")).alias("week_start")
    counts = (
        listings.distinct()
        .groupBy(week, "pdt_id")
        .agg(F.count("*").alias("n_listings"))
    )
    product_window = Window.partitionBy("pdt_id").orderBy("week_start")
    top_products = top_products_by_group(counts, "week_start", "n_listings", "share")
    return top_products.withColumn("weeks_in_top", F.row_number().over(product_window))


def most_reviewed_products(labelled: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each segment's most reviewed products, with their share of its reviews."""
    reviews = listings.groupBy("pdt_id").agg(F.max("review_num").alias("n_reviews"))
    products = labelled.select("pdt_id", "cluster").join(reviews, "pdt_id", "left")
    return top_products_by_group(
        products.fillna({"n_reviews": 0}), "cluster", "n_reviews", "review_share"
    )


def daily_reach(listings: DataFrame) -> DataFrame:
    """Estimate distinct product counts per day, per trailing week and to date.

    One scan builds a HyperLogLog sketch per day; the windows only merge these few sketches.
    """
    daily_sketches = listings.groupBy(
        utc_day_number(F.col("crawled_at")).alias("day")
    ).agg(
        F.count("*").alias("n_listings"),
        F.hll_sketch_agg(F.xxhash64("pdt_id"), REACH_SKETCH_BITS).alias("sketch"),
    )

    def estimate_reach(start_offset: int) -> Column:
        window = Window.orderBy("day").rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        F.date_from_unix_date("day").alias("crawl_date"),
        "n_listings",
        F.hll_sketch_estimate("sketch").alias("reach_day"),
        estimate_reach(-6).alias("reach_week"),
        estimate_reach(Window.unboundedPreceding).alias("reach_total"),
    )


def frequent_products(listings: DataFrame, min_share: float) -> DataFrame:
    """Find products whose estimated share of all rows is at least ``min_share``, in one scan.

    Only sketches are shuffled, regardless of product cardinality. They are sized to keep the error
    within a tenth of ``min_share``; a value too small for that bound raises ``ValueError``.
    """
    min_supported_share = 10 * SKETCH_ERROR / MAX_TRACKED_PRODUCTS
    if not min_supported_share <= min_share <= 1:
        raise ValueError(f"min_share must be from {min_supported_share:g} to 1")
    n_tracked = round(10 * SKETCH_ERROR / min_share)
    sketches = listings.groupBy(F.expr(f"spark_partition_id() % {SKETCH_GROUPS}")).agg(
        F.expr(f"approx_top_k_accumulate(pdt_id, {n_tracked}) AS sketch"),
        F.count("*").alias("n_rows"),
    )
    # Group by a constant so an empty table, which has no sketches to combine, produces no row.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    estimates = merged.selectExpr(
        "n_rows", f"inline(approx_top_k_estimate(sketch, {n_tracked}))"
    )
    return estimates.filter(F.col("count") >= min_share * F.col("n_rows")).select(
        F.col("item").alias("pdt_id"), F.col("count").alias("n_listings")
    )


def recommendation_uplift(
    labelled: DataFrame, listings: DataFrame, demand: DataFrame
) -> DataFrame:
    """Compare each labelled product's share of listings with its expected recommendation share.

    ``demand`` has ``n_requests`` and ``requests_per_product`` for each of the five segments, so it
    is small enough to broadcast.
    """
    total_requests = F.sum("n_requests").over(Window.partitionBy())
    expected_shares = demand.select(
        "cluster",
        F.try_divide("requests_per_product", total_requests).alias("expected_share"),
    )
    products = labelled.select("pdt_id", "cluster").join(
        count_exposures(listings), "pdt_id", "left"
    )
    total_listings = products.agg(F.sum("n_listings")).scalar()
    return (
        products.fillna({"n_listings": 0})
        .withColumn("listing_share", F.try_divide("n_listings", total_listings))
        .join(F.broadcast(expected_shares), "cluster", "left")
        .select("pdt_id", "cluster", "n_listings", "listing_share", "expected_share")
        .withColumn("uplift", F.try_divide("expected_share", "listing_share"))
    )

"""Streaming jobs for crawled pages and survey rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import extraction, features
from shelfwise.operators.current import get_latest_fetches
from shelfwise.session import cached, core_count, fills_all_cores, resolve_output_dir
from shelfwise.shop import Shop
from shelfwise.sources import schemas
from shelfwise.sources.inputs import read_table
from shelfwise.sources.tables import StoredTable
from shelfwise.streaming.runner import Pace


def _read_page_stream(
    spark: SparkSession, data_dir: str, name: str, pace: Pace
) -> DataFrame:
    """Read a stream of pages, repartitioning it if the table is too small to use all cores."""
    pages = pace.read(spark, data_dir, name)
    if fills_all_cores(read_table(spark, data_dir, name)):
        return pages
    return pages.repartition(core_count(spark), "fetch_id")


def stream_current_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    shop: Shop = Shop(),
) -> DataFrame:
    """Upsert each product's latest card, first/last seen times and card count as pages arrive."""
    pages = _read_page_stream(spark, data_dir, "listing_pages", pace)
    cards = extraction.accepted_cards(extraction.extract_cards(pages, shop))
    fields = F.struct("product_name", "brand_name", "price", "review_num")
    products = cards.groupBy("pdt_id").agg(
        F.max_by(fields, F.struct("crawled_at", "fetch_id", "card_pos")).alias(
            "newest"
        ),
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
        F.count("*").alias("n_cards"),
    )
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/live_catalog",
        f"{schemas.LISTING_FIELDS}, first_seen timestamp, last_seen timestamp, n_cards bigint",
        key=["pdt_id"],
    )
    return pace.upsert(products.select("*", "newest.*"), table)


def stream_current_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    shop: Shop = Shop(),
) -> DataFrame:
    """Upsert each product's latest survey as pages arrive, and quarantine rejected pages."""
    base_dir = resolve_output_dir(spark, output_dir)
    quarantine = StoredTable(
        spark, f"{base_dir}/live_rejected_pages", schemas.REJECTED_PAGES_SCHEMA
    )
    table = StoredTable(
        spark,
        f"{base_dir}/live_answers",
        f"pdt_id string, response_pos int, {schemas.ANSWER_FIELDS},"
        " fetch_id bigint, crawled_at timestamp",
        key=["pdt_id"],
    )
    surveys = extraction.extract_surveys(
        _read_page_stream(spark, data_dir, "product_pages", pace), shop
    )
    is_rejected = F.isnotnull("reason")
    # Give each rejected page its own grouping key, so one query and one parse feed both tables.
    candidates = surveys.filter(is_rejected | (F.col("n_answers") > 0)).withColumns(
        {
            "rejected_id": F.when(is_rejected, F.col("fetch_id")),
            "answers": F.when(~is_rejected, F.col("answers")),
        }
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            quarantine.append(changes.filter(is_rejected), tag=f"batch-{batch_id}")
            table.upsert(extraction.accepted_answers(changes))

    return pace.run(get_latest_fetches(candidates, "rejected_id"), table, write_batch)


def stream_product_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update the feature table as survey rows arrive, joining against static listings.

    The state holds the earliest answer per topic, so an older, late-arriving row corrects features.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/live_features"
    table = StoredTable(spark, path, schemas.PRODUCT_FEATURES_SCHEMA, key=["pdt_id"])
    values = features.select_answer_values(
        features.first_answers(pace.read(spark, data_dir, "review_detail"))
    )
    with cached(
        features.mean_prices(read_table(spark, data_dir, "products"))
    ) as prices:
        # An inner join may short-circuit, but state only commits once a partition is fully read.
        with_prices = values.join(prices, "pdt_id", "left")
        return pace.run(
            with_prices,
            table,
            lambda batch, _: table.upsert(features.encode_features(batch)),
        )


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    shop: Shop = Shop(),
) -> DataFrame:
    """Count failed, rejected and empty product pages in two-hour windows sliding every hour.

    A rising ``bad_share`` indicates an outage or a markup change.
    """
    surveys = extraction.extract_surveys(
        _read_page_stream(spark, data_dir, "product_pages", pace), shop
    )
    reason = F.col("reason")
    metrics = surveys.groupBy(F.window("fetched_at", "2 hours", "1 hour")).agg(
        F.count("*").alias("n_fetches"),
        F.count_if(reason == "no_html").alias("n_failed"),
        F.count_if(reason != "no_html").alias("n_rejected"),
        F.count_if(reason.isNull() & (F.col("n_answers") == 0)).alias("n_empty"),
        (F.count(reason) / F.count("*")).alias("bad_share"),
    )
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/crawl_health",
        "window_start timestamp, n_fetches bigint, n_failed bigint, n_rejected bigint,"
        " n_empty bigint, bad_share double",
        key=["window_start"],
    )
    return pace.upsert(metrics.withColumn("window_start", F.col("window.start")), table)

"""Jobs that parse a stored crawl into listings and survey answers.

``shop`` defines the shop's URL patterns and the selector for each field.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import crawl, current, extraction
from shelfwise.operators.skew import lookup_join
from shelfwise.session import (
    cached,
    run_concurrently,
    resolve_output_dir,
    create_local_frame,
    repartition_across_cores,
    partition_sizing_for,
)
from shelfwise.shop import Shop
from shelfwise.sources import schemas
from shelfwise.sources.arrivals import Files, ProcessedFileLog, compute_fingerprint
from shelfwise.sources.inputs import read_pages, read_table, table_files
from shelfwise.sources.page_files import read_page_files
from shelfwise.sources.tables import StoredTable

_REJECTED_CARDS_SCHEMA = (
    "fetch_id bigint, url string, card_pos int, href string, reason string"
)
_UNUSABLE_PAGES_SCHEMA = "shop string, url string, fetch_id bigint, reason string"
_CATALOG_LISTINGS_SCHEMA = f"shop string, {schemas.FETCHED_LISTINGS_SCHEMA}"
_CATALOG_ANSWERS_SCHEMA = f"shop string, {schemas.FETCHED_ANSWERS_SCHEMA}"

Transform = Callable[[DataFrame], DataFrame]


def _read_batch_pages(batch: Files, name: str) -> DataFrame:
    return repartition_across_cores(batch.read(schemas.INPUT_TABLES[name]), "fetch_id")


def _load_incrementally(
    table: StoredTable,
    quarantine: StoredTable,
    read_history: Callable[[], DataFrame],
    data_dir: str,
    name: str,
    parse: Transform,
    select_accepted: Transform,
) -> DataFrame:
    """Seed ``table`` from ``read_history`` if needed, and append the rows from unprocessed files.

    A file is logged as processed last, so at worst an interruption causes it to be parsed again.
    Fetches that are already loaded are then excluded by id, after the HTML has been dropped.
    """
    spark = table.spark
    file_log = ProcessedFileLog(table.spark, f"{table.path}_files")
    for batch in table_files(spark, data_dir, name).unread_batches(file_log):
        with cached(parse(_read_batch_pages(batch, name))) as parsed:
            rejected, accepted = parsed.filter(F.isnotnull("reason")), select_accepted(
                parsed
            )
            if quarantine.exists():
                rejected = crawl.exclude_loaded_fetches(rejected, quarantine.read())
            if table.exists():
                quarantine.append(rejected)
                accepted = crawl.exclude_loaded_fetches(accepted, table.read())
            else:
                run_concurrently(
                    spark,
                    partial(table.create, read_history()),
                    partial(quarantine.append, rejected),
                )
            table.append(accepted)
        file_log.record(batch)
    if not table.exists():
        table.create(read_history())
    return table.read().filter(F.isnotnull("fetch_id"))


def load_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
) -> DataFrame:
    """Append the product cards from fetched listing pages to the listings table, and return them.

    The table is seeded with rows from earlier crawls, which have no ``fetch_id``. Cards without a
    product id and pages without cards are quarantined in ``rejected_cards``. The job is idempotent
    and incremental: each fetch is loaded once, and reruns read only new files.
    """
    folder = resolve_output_dir(spark, output_dir)
    null_columns = ("NULL AS fetch_id", "NULL AS card_pos")
    return _load_incrementally(
        StoredTable(spark, f"{folder}/listings", schemas.FETCHED_LISTINGS_SCHEMA),
        StoredTable(spark, f"{folder}/rejected_cards", _REJECTED_CARDS_SCHEMA),
        lambda: read_table(spark, data_dir, "products").selectExpr("*", *null_columns),
        data_dir,
        "listing_pages",
        partial(extraction.extract_cards, shop=shop),
        extraction.accepted_cards,
    )


def load_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
) -> DataFrame:
    """Append the answers from fetched product pages to the survey table, and return them.

    The table is seeded with rows from earlier crawls, which have no ``fetch_id``. Invalid pages are
    rejected in full and quarantined in ``rejected_pages``. The job is idempotent and incremental:
    each fetch is loaded once, and reruns read only new files.
    """
    folder = resolve_output_dir(spark, output_dir)
    return _load_incrementally(
        StoredTable(spark, f"{folder}/answers", schemas.FETCHED_ANSWERS_SCHEMA),
        StoredTable(spark, f"{folder}/rejected_pages", schemas.REJECTED_PAGES_SCHEMA),
        lambda: read_table(spark, data_dir, "review_detail").selectExpr(
            "*", "NULL AS fetch_id"
        ),
        data_dir,
        "product_pages",
        partial(extraction.extract_surveys, shop=shop),
        extraction.accepted_answers,
    )


class Catalog(NamedTuple):
    """The stored listings and answers of an ingested crawl, with a tag that identifies the crawl."""

    listings: DataFrame
    answers: DataFrame
    tag: str

    def joined(self) -> DataFrame:
        """Inner join the cards to the survey answers on ``pdt_id``, keeping each card's ``shop``."""
        cards = self.listings.drop("crawled_at")
        answers = self.answers.drop("shop", "fetch_id", "crawled_at")
        card_answers = lookup_join(
            cards, answers, ["pdt_id"], ["fetch_id", "card_pos"], "inner"
        )
        return card_answers.select(*cards.columns, *answers.drop("pdt_id").columns)


def _parse_incrementally(
    spark: SparkSession, data_dir: str, name: str, parse: Transform, folder: str
) -> tuple[DataFrame, str]:
    """Apply ``parse`` to a table of pages, and return the rows and the source files' version.

    Results are stored, so each file is parsed once. Rows from replaced or deleted files are excluded.
    """
    empty_pages = create_local_frame(
        spark, [], f"{schemas.INPUT_TABLES[name]}, file_key bigint"
    )
    table = StoredTable(
        spark, f"{folder}/{name}", parse(empty_pages).schema.simpleString()
    )
    files = table_files(spark, data_dir, name)
    for batch in files.unread_batches(table):
        table.append(parse(_read_batch_pages(batch, name)))
    current_rows = table.read().join(files.keys(), "file_key", "left_semi")
    return current_rows.drop("file_key"), files.version


def _write_with_quarantine(
    table: StoredTable,
    tag: str,
    shop: Shop,
    parsed: DataFrame,
    select_accepted: Transform,
) -> None:
    """Write the rejected rows to a quarantine table, then the accepted rows to ``table``."""
    reason = F.when(F.isnull("fetch_id"), "not_fetched").otherwise(F.col("reason"))
    quarantine = StoredTable(
        table.spark, f"{table.path}_unusable", _UNUSABLE_PAGES_SCHEMA
    )
    shop_column = {"shop": F.lit(shop.name)}
    with cached(parsed.withColumn("reason", reason)) as df:
        quarantine.rebuild(
            tag, lambda: df.filter(F.isnotnull("reason")).withColumns(shop_column)
        )
        table.rebuild(tag, lambda: select_accepted(df).withColumns(shop_column))


def collect_catalog(
    spark: SparkSession, data_dir: str, folder: str, shop: Shop
) -> Catalog:
    """Store the cards from the planned listing pages and the answers from their product pages.

    Only the latest successful fetch of each URL is used. Only new files are parsed, and a stage is
    rerun only if its own inputs have changed.
    """
    parsed_dir = f"{folder}/parsed-{compute_fingerprint(shop.selectors)}"
    parse_listings = partial(extraction.parse_listing_pages, shop=shop)
    parse_surveys = partial(extraction.extract_surveys, shop=shop)
    (listing_pages, listings_version), (surveys, surveys_version) = run_concurrently(
        spark,
        lambda: _parse_incrementally(
            spark, data_dir, "listing_pages", parse_listings, parsed_dir
        ),
        lambda: _parse_incrementally(
            spark, data_dir, "product_pages", parse_surveys, parsed_dir
        ),
    )
    listings = StoredTable(
        spark, f"{folder}/catalog_listings", _CATALOG_LISTINGS_SCHEMA
    )
    answers = StoredTable(spark, f"{folder}/catalog_answers", _CATALOG_ANSWERS_SCHEMA)
    tag = compute_fingerprint(
        shop, table_files(spark, data_dir, "crawl_plan").version, listings_version
    )
    if not listings.is_built(tag):
        urls = crawl.expand_crawl_plan(
            read_table(spark, data_dir, "crawl_plan"), shop
        ).select("url")
        cards = extraction.explode_cards(
            crawl.join_latest_pages(urls.distinct(), listing_pages)
        )
        _write_with_quarantine(listings, tag, shop, cards, extraction.accepted_cards)
    tag = compute_fingerprint(tag, surveys_version)
    if not answers.is_built(tag):
        urls = (
            listings.read()
            .select("pdt_id")
            .distinct()
            .select("*", crawl.product_url(shop))
        )
        latest = crawl.join_latest_pages(urls, surveys)
        _write_with_quarantine(answers, tag, shop, latest, extraction.accepted_answers)
    return Catalog(listings.read(), answers.read(), tag)


def ingest_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
) -> DataFrame:
    """Ingest the planned crawl, and return the stored cards joined to their survey answers."""
    catalog = collect_catalog(
        spark, data_dir, resolve_output_dir(spark, output_dir), shop
    )
    return catalog.joined().drop("shop")


def ingest_shops(
    spark: SparkSession,
    data_dir: str,
    shops: Sequence[Shop],
    output_dir: str | None = None,
    crawl_dirs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest the crawls of several shops concurrently, each with its own URLs and selectors.

    A shop's tables are read from ``<data_dir>/<name>``, unless ``crawl_dirs`` maps its name to
    another directory. Each shop is stored and joined separately, so ids cannot collide across shops.
    """
    if not shops or len({shop.name.casefold() for shop in shops}) < len(shops):
        raise ValueError("give one shop or more, each with a name of its own")
    folder = resolve_output_dir(spark, output_dir)

    def ingest(shop: Shop) -> DataFrame:
        crawl_dir = (crawl_dirs or {}).get(shop.name, f"{data_dir}/{shop.name}")
        return collect_catalog(
            spark, crawl_dir, f"{folder}/shops/{shop.name}", shop
        ).joined()

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(ingest, shop) for shop in shops)),
    )


def listing_urls(spark: SparkSession, data_dir: str, shop: Shop = Shop()) -> DataFrame:
    """Return every listing URL in the crawl plan with its status: fetched, failed or missing."""
    urls = crawl.expand_crawl_plan(read_table(spark, data_dir, "crawl_plan"), shop)
    return crawl.with_fetch_status(urls, read_table(spark, data_dir, "listing_pages"))


def resume_product_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    offset: int = 2_000,
    shop: Shop = Shop(),
) -> DataFrame:
    """Return all product URLs in crawl order, storing those after the first ``offset`` as pending."""
    urls = crawl.product_crawl_order(read_pages(spark, data_dir, "listing_pages"), shop)
    flagged_urls = urls.withColumn("pending", F.col("seq") >= offset)
    path = f"{resolve_output_dir(spark, output_dir)}/pending_urls"
    StoredTable(spark, path, "seq bigint, url string").replace(
        flagged_urls.filter("pending")
    )
    return flagged_urls


def product_pages_to_fetch(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Return the listed products with no successfully fetched page, and their failed fetch counts."""
    return crawl.unfetched_products(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "product_pages"),
        shop,
    )


def read_page_folder(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Read the ``<fetch_id>.html`` listing pages in ``data_dir``, and count the cards on each."""
    return extraction.count_cards(read_page_files(spark, data_dir), shop)


def extract_elements(
    spark: SparkSession,
    data_dir: str,
    selectors: Sequence[str] = ("h1", "div.ad", "nav > ul > li"),
) -> DataFrame:
    """Extract the text and first link of every element matching a selector in the stored pages."""
    pages = read_pages(spark, data_dir, "pages").select("page_id", "html")
    return extraction.select_elements(pages, selectors)


def extract_products(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Dry-run ``load_listings``: return all cards and pages without cards, with rejection reasons."""
    return extraction.extract_cards(read_pages(spark, data_dir, "listing_pages"), shop)


def extract_reviews(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Dry-run ``load_surveys``: return the answers it would append, without writing anything."""
    surveys = extraction.extract_surveys(
        read_pages(spark, data_dir, "product_pages"), shop
    )
    return extraction.accepted_answers(surveys)


def zip_by_position(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Build product rows by zipping a page's fields by position, for pages laid out as flat lists."""
    return extraction.zip_field_lists(
        read_pages(spark, data_dir, "listing_pages"), shop
    )


def listing_page_audit(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Count fields per listing fetch. Mismatches indicate changed markup or a broken download."""
    return extraction.audit_field_counts(
        read_pages(spark, data_dir, "listing_pages"), shop
    )


def extract_rejects(
    spark: SparkSession, data_dir: str, shop: Shop = Shop()
) -> DataFrame:
    """Return every rejected product page, with the reason and whether a later fetch was accepted."""
    return crawl.rejected_fetches(read_pages(spark, data_dir, "product_pages"), shop)


def merge_current_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
) -> DataFrame:
    """Upsert the fetched cards into the table of each product's current listing, and return it.

    ``outcome`` records each row's merge result. An older page never overwrites a newer row.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/current_listings"
    catalog = StoredTable(
        spark, path, f"{schemas.LISTINGS_SCHEMA}, outcome string", key=["pdt_id"]
    )
    initial_listings = current.get_top_listings(read_table(spark, data_dir, "products"))
    catalog.create(initial_listings.withColumn("outcome", F.lit("kept")))
    cards = extraction.extract_cards(read_pages(spark, data_dir, "listing_pages"), shop)
    catalog.upsert(
        current.get_listing_upserts(catalog.read(), extraction.accepted_cards(cards))
    )
    return catalog.read()


def merge_current_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop: Shop = Shop(),
) -> DataFrame:
    """Replace the entire stored survey of each refetched product, and return all current answers."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_answers"
    answers = StoredTable(
        spark, path, f"{schemas.ANSWERS_SCHEMA}, origin string", key=["pdt_id"]
    )
    history = read_table(spark, data_dir, "review_detail")
    with partition_sizing_for(history):
        answers.create(
            current.get_latest_answers(history).withColumn("origin", F.lit("stored"))
        )
    surveys = extraction.extract_surveys(
        read_pages(spark, data_dir, "product_pages"), shop
    )
    changes = current.get_survey_updates(answers.read(), surveys)
    answers.upsert(changes.withColumn("origin", F.lit("fetched")))
    return answers.read()

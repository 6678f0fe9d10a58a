"""Test that per-task memory usage stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.operators import extraction
from shelfwise.operators.batches import with_batch_columns
from shelfwise.operators.quality import merge_copies
from shelfwise.plans import collection, quality
from shelfwise.shop import Shop
from shelfwise.sources import tables
from tests.helpers import assert_same_rows, timestamp_at, write_tables

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_NUMBERS = range(1, 151)


@pytest.fixture
def bulky_crawl(tmp_path):
    """Write a synthetic crawl with 15 MB of padded pages compressed into each small file."""
    padding = " " * 100_000
    base_url = "https://shop.example/Skincare/1"
    listings = []
    products = []
    survey_template = (
        '<div class="pdt_review--score"><h5>q</h5>'
        '<div class="pdt_review--per"><strong>r</strong><em>{}%</em></div></div>'
    )
    card_template = (
        '<div class="thumbnail_list"><ul><li><a href="/Product/{}"></a></li></ul></div>'
    )
    for n in PAGE_NUMBERS:
        url = f"https://shop.example/Product/{n}"
        listings.append(
            (
                n,
                f"{base_url}?page={n}",
                n,
                timestamp_at(0),
                card_template.format(n) + padding,
            )
        )
        products.append(
            (n, url, str(n), timestamp_at(0), survey_template.format(n) + padding)
        )
    pages = {"listing_pages": listings, "product_pages": products}
    return write_tables(
        tmp_path / "crawl", crawl_plan=[(1, base_url, 1, len(listings))], **pages
    )


@pytest.fixture
def refuse_large_batches(spark, monkeypatch):
    """Parse each file in a single task that fails on any batch larger than 2 * SLICE_BYTES."""

    def with_checked_batch_columns(frame, ddl, compute, consumed):
        def compute_with_size_check(batch):
            if batch.nbytes > 2 * extraction.SLICE_BYTES:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return compute(batch)

        return with_batch_columns(frame, ddl, compute_with_size_check, consumed)

    spark.conf.unset(BATCH_LIMIT)
    monkeypatch.setattr(session, "MIN_BYTES_PER_CORE", 0)
    monkeypatch.setattr(extraction, "with_batch_columns", with_checked_batch_columns)


@pytest.fixture(params=["64m", "268435456"])
def high_batch_limit(spark, refuse_large_batches, request):
    """Set the session's Arrow batch size limit far above what a task accepts."""
    spark.conf.set(BATCH_LIMIT, request.param)
    yield
    spark.conf.unset(BATCH_LIMIT)


def test_shops_are_parsed_in_small_batches(spark, bulky_crawl, refuse_large_batches):
    shops = [Shop(name="a"), Shop(name="b")]
    crawl_dirs = dict.fromkeys("ab", bulky_crawl)
    result_df = collection.ingest_shops(
        spark, bulky_crawl, shops, crawl_dirs=crawl_dirs
    )
    expected = [(shop, str(n), float(n)) for shop in "ab" for n in PAGE_NUMBERS]
    assert_same_rows(result_df.select("shop", "pdt_id", "response_percent"), expected)


def test_catalog_is_parsed_in_small_batches(spark, bulky_crawl, refuse_large_batches):
    result_df = collection.ingest_catalog(spark, bulky_crawl).select(
        "pdt_id", "response_percent"
    )
    assert_same_rows(result_df, [(str(n), float(n)) for n in PAGE_NUMBERS])


def test_session_batch_limit_is_preserved(spark, awkward_dir):
    with session.configured(spark, {BATCH_LIMIT: "1m"}):
        collection.extract_products(spark, awkward_dir)
        assert spark.conf.get(BATCH_LIMIT) == "1m"


@pytest.mark.parametrize("job", [collection.ingest_catalog, collection.extract_reviews])
def test_batches_stay_small_with_high_session_limit(
    spark, bulky_crawl, high_batch_limit, job
):
    result_df = job(spark, bulky_crawl).select("pdt_id", "response_percent")
    assert_same_rows(result_df, [(str(n), float(n)) for n in PAGE_NUMBERS])


def test_compaction_limits_rows_per_task(spark, tmp_path, monkeypatch):
    rows_per_task, max_partition_sizes = 1_000, []
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(tables, "MAX_GROUP_ROWS", rows_per_task // 4)
    n_rows = 2 * rows_per_task * session.shuffle_partition_count(spark)
    answers = [("1", "q", "r", None, pos, timestamp_at(0)) for pos in range(n_rows)]

    def get_max_group_size(df, group_col):
        return df.groupBy(group_col).count().agg(F.max("count")).first()[0]

    def spy_merge_copies(df):
        max_partition_sizes.append(get_max_group_size(df, F.spark_partition_id()))
        return merge_copies(df)

    monkeypatch.setattr("shelfwise.operators.quality.merge_copies", spy_merge_copies)
    original_conf = spark.conf.getAll
    compacted_df = quality.compact_surveys(
        spark, write_tables(tmp_path, review_detail=answers * 2)
    )
    assert_same_rows(compacted_df, [(*answer, 2) for answer in answers])
    assert max(max_partition_sizes) < 2 * rows_per_task
    assert get_max_group_size(compacted_df, F.input_file_name()) < 2 * rows_per_task
    assert spark.conf.getAll == original_conf

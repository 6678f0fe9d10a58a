"""Tests for incremental page ingestion, malformed HTML handling and per-shop configuration."""

import time

import pytest

from shelfwise import session
from shelfwise.plans import collection
from shelfwise.shop import Shop
from shelfwise.sources import arrivals
from shelfwise.sources.tables import StoredTable
from tests import slow_pages
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    write_input_files,
    corrupt_files,
    collect_sorted_rows,
    table_rows,
    write_tables,
)


@pytest.fixture
def pages(awkward_dir):
    table_names = "crawl_plan", "listing_pages", "product_pages"
    return {
        name: [tuple(row.values()) for row in table_rows(awkward_dir, name)]
        for name in table_names
    }


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (collection.load_listings, "listing_pages", slow_pages.all_cards),
        (collection.load_surveys, "product_pages", slow_pages.all_answers),
    ],
)
def test_incremental_load_reads_only_new_files_without_shuffling_html(
    spark, awkward_dir, pages, tmp_path, monkeypatch, job, name, expected
):
    midpoint = len(pages[name]) // 2
    output_dir = str(tmp_path / "stored")
    write_tables(tmp_path, products=[], review_detail=[])
    job(
        spark,
        write_input_files(tmp_path, "old [1] 100%", **{name: pages[name][:midpoint]}),
        output_dir,
    )
    corrupt_files(*(tmp_path / f"{name}.parquet").iterdir())
    write_input_files(tmp_path, "new", **{name: pages[name][midpoint - 3 : -2]})
    write_input_files(tmp_path, "newer", **{name: pages[name][-2:]})

    plans, original_write = [], StoredTable._write

    def capture_plan_and_write(table, kind, df, tag=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, kind, df, tag)

    monkeypatch.setattr(StoredTable, "_write", capture_plan_and_write)
    monkeypatch.setattr(session, "MIN_BYTES_PER_CORE", 0)
    monkeypatch.setattr(arrivals, "BATCH_FILES", 1)
    assert_same_rows(job(spark, str(tmp_path), output_dir), expected(awkward_dir))
    _, *parser_inputs = "".join(plans).split("MapInArrow")
    assert parser_inputs and all(
        "Exchange" not in p.split("FileScan")[0] for p in parser_inputs
    )


def test_ingest_parses_only_new_files_and_drops_rows_from_replaced_files(
    spark, awkward_dir, pages, tmp_path
):
    surveys = pages.pop("product_pages")
    output_dir = tmp_path / "stored"
    incorrect_rows = [
        (row[0], *row[1:3], timestamp_at(9_000), "<p>wrong page</p>")
        for row in surveys[50:]
    ]
    write_input_files(tmp_path, "old", **pages, product_pages=surveys[:50])
    collection.ingest_catalog(
        spark,
        write_input_files(tmp_path, "new", product_pages=incorrect_rows),
        str(output_dir),
    )
    corrupt_files(*tmp_path.glob("*.parquet/old.parquet"))
    data_dir = write_input_files(tmp_path, "new", product_pages=surveys[50:])
    result_df = collection.ingest_catalog(spark, data_dir, str(output_dir))
    assert_same_rows(result_df, collection.ingest_catalog(spark, awkward_dir))
    assert len(list((output_dir / "catalog_listings").iterdir())) == 1


def test_parses_megabyte_of_unclosed_tags_without_truncation(spark, tmp_path):
    # These synthetic pages are intentionally malformed.
    n = 13_000
    card = '<div class="thumbnail_list"><ul><li><a href="/7"><div class=ellipsis><div class=brand>'
    block = '<div class="pdt_review--score"><h5></h5><div class="pdt_review--per"><strong><em>'
    data_dir = write_tables(
        tmp_path,
        pages=[(1, "u", '<div class="ad">' * 70_000 + "end")],
        listing_pages=[(1, "u", 1, timestamp_at(0), card * n + "end")],
        product_pages=[(1, "u", "7", timestamp_at(0), block * n + "5%")],
        products=[],
        review_detail=[],
    )
    start_time = time.perf_counter()
    assert (
        collection.extract_elements(spark, data_dir).filter("content = 'end'").count()
        == 70_000
    )
    assert (
        collection.load_listings(spark, data_dir).filter("brand_name = 'end'").count()
        == n
    )
    assert (
        collection.load_surveys(spark, data_dir).filter("response = '5%'").count() == n
    )
    assert time.perf_counter() - start_time < 60


def test_ingest_uses_per_shop_settings(spark, tmp_path):
    # Both shops and their pages are synthetic. They share the same product and fetch IDs.
    mall = Shop(
        name="mall",
        page_parameter="/p",
        product_url_prefix="https://mall.example/item/",
        card="OL.goods>li",
        product_name="b",
        survey_block="section",
        question="h2",
        answer="p",
    )
    html_by_shop = {
        Shop(): (
            '<div class="thumbnail_list"><ul><li><a href="/7"><div class="ellipsis">Toner',
            '<div class="pdt_review--score"><h5>q</h5><div class="pdt_review--per">',
        ),
        mall: ('<ol class="goods"><li><a href="/7"><b>Cream', "<section><h2>r</h2><p>"),
    }
    for shop, (listing, survey) in html_by_shop.items():
        answer = f"{survey}<strong>{shop.name}</strong><em>9%</em>"
        write_tables(
            tmp_path / shop.name,
            crawl_plan=[(1, "list", 1, 2)],
            listing_pages=[
                (1, f"list{shop.page_parameter}1", 1, timestamp_at(0), listing)
            ],
            product_pages=[
                (1, f"{shop.product_url_prefix}7", "7", timestamp_at(0), answer)
            ],
        )
    assert collect_sorted_rows(
        collection.ingest_shops(spark, str(tmp_path), list(html_by_shop), str(tmp_path))
    ) == [
        ("mall", 1, 0, "7", "Cream", None, None, 0, 0, "r", "mall", 9.0),
        ("shop", 1, 0, "7", "Toner", None, None, 0, 0, "q", "shop", 9.0),
    ]
    path = f"{tmp_path}/shops/mall/catalog_listings_unusable"
    unusable_table = StoredTable(spark, path, "shop string, url string, reason string")
    assert collect_sorted_rows(unusable_table.read()) == [
        ("mall", "list/p2", "not_fetched")
    ]


@pytest.mark.parametrize("setting", [{"name": "../elsewhere"}, {"card": "ul li"}])
def test_rejects_invalid_shop_settings(setting):
    with pytest.raises(ValueError):
        Shop(**setting)

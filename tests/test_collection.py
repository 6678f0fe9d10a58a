"""Test collection jobs against a pure-Python reference implementation and across restarts."""

from collections import defaultdict
from itertools import zip_longest

import pytest

from shelfwise.operators.extraction import select_elements
from shelfwise.plans import collection
from shelfwise.sources import schemas
from shelfwise.sources.tables import StoredTable
from tests import slow_pages
from tests.awkward_shop import PRODUCT_URL
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    stop_during_write,
    table_rows,
    write_tables,
)


def read_stored_table(spark, output_dir, name, schema):
    return StoredTable(spark, f"{output_dir}/{name}", schema).read()


def read_tuples(data_dir, name):
    return [tuple(row.values()) for row in table_rows(data_dir, name)]


def test_load_listings_parses_sample_page(spark, tmp_path):
    # The page and its products are synthetic test data.
    html = """<div class="brand">outside</div><div class="thumbnail_list"><ul>
      <li><a href="/Product/101"><div class="brand">Alpha</div><div class="x ellipsis">Toner</div>
        <span class="discount_price">30,000</span><div class="review_count">1,234</div></a></li>
      <li><a href="/Event/spring">sale</a></li>
      <li><a href="/Product/0102"><div class="brand">B&amp;B</div>
        <div class="ellipsis">Cream <b>"Rich"</b></div></a><ul><li>badge</li></ul></li>"""
    data_dir = write_tables(
        tmp_path, products=[], listing_pages=[(9, "u", 1, timestamp_at(0), html)]
    )
    assert collect_sorted_rows(collection.load_listings(spark, data_dir)) == [
        (9, 0, "101", "Toner", "Alpha", 30_000, 1_234, timestamp_at(0)),
        (9, 2, "102", 'Cream "Rich"', "B&B", None, 0, timestamp_at(0)),
    ]


def test_select_elements_handles_truncated_utf8(spark):
    html = "concat('<h1>&amp;', string(substring(binary('가'), 1, 2))) AS html"
    elements_df = select_elements(spark.range(1).selectExpr(html), ["h1"])
    assert elements_df.first().content == "&\ufffd"


def test_load_listings(spark, any_dir, tmp_path):
    loaded_df = collection.load_listings(spark, any_dir, str(tmp_path))
    assert_same_rows(loaded_df, slow_pages.all_cards(any_dir))
    stored_df = read_stored_table(
        spark, tmp_path, "listings", schemas.FETCHED_LISTINGS_SCHEMA
    )
    existing_df = stored_df.filter("fetch_id IS NULL").drop("fetch_id", "card_pos")
    assert_same_rows(existing_df, read_tuples(any_dir, "products"))
    rejected = []
    for fetch_id, *_, html in read_tuples(any_dir, "listing_pages"):
        cards = slow_pages.card_elements(slow_pages.parse(html))
        for pos, card in enumerate(cards):
            if not slow_pages.product_id(card):
                rejected.append((fetch_id, pos, "no_product_id"))
        if not cards:
            rejected.append((fetch_id, None, "no_html" if html is None else "no_cards"))
    schema = "fetch_id bigint, card_pos int, reason string"
    assert_same_rows(
        read_stored_table(spark, tmp_path, "rejected_cards", schema), rejected
    )


def rejected_pages(data_dir):
    fetch_reasons = (
        (f, slow_pages.parse_survey_fetch(f)[0])
        for f in table_rows(data_dir, "product_pages")
    )
    return [
        (f["fetch_id"], f["pdt_id"], f["fetched_at"], reason)
        for f, reason in fetch_reasons
        if reason
    ]


def test_load_surveys(spark, any_dir, tmp_path):
    loaded_df = collection.load_surveys(spark, any_dir, str(tmp_path))
    assert_same_rows(loaded_df, slow_pages.all_answers(any_dir))
    stored_df = read_stored_table(
        spark, tmp_path, "answers", f"fetch_id bigint, {schemas.ANSWERS_SCHEMA}"
    )
    existing_df = stored_df.filter("fetch_id IS NULL").drop("fetch_id")
    assert_same_rows(existing_df, read_tuples(any_dir, "review_detail"))
    quarantine_df = read_stored_table(
        spark, tmp_path, "rejected_pages", schemas.REJECTED_PAGES_SCHEMA
    )
    assert_same_rows(quarantine_df, rejected_pages(any_dir))


def test_dry_runs_return_rows_that_loads_would_append(spark, awkward_dir):
    cards_df = collection.extract_products(spark, awkward_dir).filter("reason IS NULL")
    assert_same_rows(
        cards_df.drop("url", "href", "reason"), slow_pages.all_cards(awkward_dir)
    )
    answers_df = collection.extract_reviews(spark, awkward_dir)
    assert_same_rows(answers_df, slow_pages.all_answers(awkward_dir))


def test_incremental_load_appends_only_new_fetches(spark, awkward_dir, tmp_path):
    pages = read_tuples(awkward_dir, "product_pages")
    initial_dir = write_tables(
        tmp_path / "first", product_pages=pages[:100], review_detail=[]
    )
    collection.load_surveys(spark, initial_dir, str(tmp_path))
    loaded_df = collection.load_surveys(spark, awkward_dir, str(tmp_path))
    assert_same_rows(loaded_df, slow_pages.all_answers(awkward_dir))
    quarantine_df = read_stored_table(
        spark, tmp_path, "rejected_pages", schemas.REJECTED_PAGES_SCHEMA
    )
    assert_same_rows(quarantine_df, rejected_pages(awkward_dir))


def latest_fetches(data_dir, name):
    return {
        f["url"]: f
        for f in slow_pages.read_fetches(data_dir, name)
        if f["html"] is not None
    }


def test_ingest_catalog(spark, any_dir, tmp_path):
    planned_urls = {
        f"{base_url}?page={page}"
        for _, base_url, first, last in read_tuples(any_dir, "crawl_plan")
        for page in range(first, last + 1)
    }
    listing_pages = latest_fetches(any_dir, "listing_pages")
    fetches = [fetch for url, fetch in listing_pages.items() if url in planned_urls]
    cards = [
        card for fetch in fetches for card in slow_pages.parse_listing_fetch(fetch)
    ]
    surveys = defaultdict(lambda: ("unfetched", []))
    for url, fetch in latest_fetches(any_dir, "product_pages").items():
        surveys[url] = slow_pages.parse_survey_fetch(fetch)
    expected = [
        (*card[:-1], answer[1], *answer[3:6])
        for card in cards
        for answer in surveys[PRODUCT_URL + card[2]][1]
    ]
    assert_same_rows(collection.ingest_catalog(spark, any_dir, str(tmp_path)), expected)
    unusable_urls = {
        (url,) for card in cards if surveys[url := PRODUCT_URL + card[2]][0]
    }
    assert_same_rows(
        read_stored_table(spark, tmp_path, "catalog_answers_unusable", "url string"),
        unusable_urls,
    )
    unusable_listings_df = read_stored_table(
        spark, tmp_path, "catalog_listings_unusable", "url string, reason string"
    )
    attempted_urls = {fetch["url"] for fetch in table_rows(any_dir, "listing_pages")}
    unfetched = [
        (url, "no_html" if url in attempted_urls else "not_fetched")
        for url in planned_urls - set(listing_pages)
    ]
    assert_same_rows(
        unusable_listings_df.filter("reason IN ('no_html', 'not_fetched')"), unfetched
    )


def test_resume_product_crawl(spark, any_dir, tmp_path):
    expected = [
        (seq, *card[:3], PRODUCT_URL + card[2], seq >= 100)
        for seq, card in enumerate(slow_pages.all_cards(any_dir))
    ]
    assert_same_rows(
        collection.resume_product_crawl(spark, any_dir, str(tmp_path), 100), expected
    )
    pending_df = read_stored_table(
        spark, tmp_path, "pending_urls", "seq bigint, url string"
    )
    assert_same_rows(pending_df, [(row[0], row[4]) for row in expected[100:]])


def test_extract_elements(spark, any_dir):
    expected = [
        (page_id, selector, pos, element.text, element.link)
        for page_id, _, html in read_tuples(any_dir, "pages")
        for selector in ("h1", "div.ad", "nav > ul > li")
        for pos, element in enumerate(slow_pages.parse(html).select(selector))
    ]
    assert_same_rows(collection.extract_elements(spark, any_dir), expected)


def test_rejects_unsupported_selectors(spark, awkward_dir):
    with pytest.raises(ValueError, match="nav li"):
        collection.extract_elements(spark, awkward_dir, ["nav li"])


FIELDS = "div.ellipsis", "div.brand", "span.discount_price", "div.review_box"


def test_zip_by_position(spark, any_dir):
    def parse_review_count(box):
        review_count = slow_pages.number(box.first_text("div.review_count"))
        return 0 if len(box.children) == 1 else review_count

    expected = []
    for fetch in table_rows(any_dir, "listing_pages"):
        page = slow_pages.parse(fetch["html"])
        names, brands, prices, boxes = map(page.select, FIELDS)
        entries = zip_longest(
            map(slow_pages.product_id, slow_pages.card_elements(page)),
            [name.text for name in names],
            [brand.text for brand in brands],
            [slow_pages.number(price.text) for price in prices],
            map(parse_review_count, boxes),
        )
        expected += [
            (fetch["fetch_id"], pos, *row)
            for pos, row in zip(range(len(names)), entries)
        ]
    assert_same_rows(collection.zip_by_position(spark, any_dir), expected)


def test_listing_page_audit(spark, any_dir):
    expected = []
    for fetch in table_rows(any_dir, "listing_pages"):
        page = slow_pages.parse(fetch["html"])
        ids = [slow_pages.product_id(card) for card in slow_pages.card_elements(page)]
        counts = [len(page.select(field)) for field in FIELDS]
        status = "ok" if set(counts) == {len(ids)} else "misaligned"
        if not ids:
            status = "failed" if fetch["html"] is None else "empty"
        expected.append((fetch["fetch_id"], len(ids), ids.count(None), *counts, status))
    assert_same_rows(collection.listing_page_audit(spark, any_dir), expected)


def test_extract_rejects(spark, any_dir):
    latest_survey_at = {
        id_: rows[0][-1] for id_, rows in slow_pages.get_latest_surveys(any_dir).items()
    }
    expected = [
        (
            fetch_id,
            pdt_id,
            reason,
            latest_survey_at.get(pdt_id, fetched_at) > fetched_at,
        )
        for fetch_id, pdt_id, fetched_at, reason in rejected_pages(any_dir)
    ]
    assert_same_rows(collection.extract_rejects(spark, any_dir), expected)


def test_merge_current_catalog(spark, any_dir):
    def sort_key(listing):
        _, name, brand, price, review_count, crawled_at = listing[:6]
        return [
            (value is not None, value)
            for value in (crawled_at, review_count, price, name, brand)
        ]

    current = {
        row[0]: (*row, "kept")
        for row in sorted(read_tuples(any_dir, "products"), key=sort_key)
    }
    existing_ids = set(current)
    for listing in (card[2:] for card in slow_pages.all_cards(any_dir)):
        pdt_id = listing[0]
        if pdt_id not in current or sort_key(listing) > sort_key(current[pdt_id]):
            current[pdt_id] = *listing, (
                "updated" if pdt_id in existing_ids else "inserted"
            )
    assert_same_rows(collection.merge_current_catalog(spark, any_dir), current.values())


def test_merge_current_surveys(spark, any_dir):
    crawls = defaultdict(lambda: defaultdict(dict))
    for row in read_tuples(any_dir, "review_detail"):
        crawls[row[0]][row[-1]][repr(row)] = *row, "stored"
    for pdt_id, answers in slow_pages.get_latest_surveys(any_dir).items():
        fetched = {a[1]: (pdt_id, *a[3:6], a[1], a[6], "fetched") for a in answers}
        crawls[pdt_id].setdefault(answers[0][-1], fetched)
    expected = [
        row for by_time in crawls.values() for row in by_time[max(by_time)].values()
    ]
    assert_same_rows(collection.merge_current_surveys(spark, any_dir), expected)


@pytest.mark.parametrize(
    ("job", "n_writes"),
    [
        (collection.load_listings, 4),
        (collection.load_surveys, 4),
        (collection.ingest_catalog, 6),
        (collection.merge_current_catalog, 2),
        (collection.merge_current_surveys, 2),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, n_writes
):
    expected = collect_sorted_rows(job(spark, awkward_dir))
    for write_number in range(1, n_writes + 1):
        output_dir = str(tmp_path / str(write_number))
        with stop_during_write(write_number):
            job(spark, awkward_dir, output_dir)
        assert_same_rows(job(spark, awkward_dir, output_dir), expected)
    assert_same_rows(job(spark, awkward_dir, output_dir), expected)

"""Extract product cards, survey answers and individual elements from DataFrames of HTML pages.

Each page is parsed once, within its partition, and Python workers return only the raw text of the
selected elements. Number parsing, validation and rejection are Spark expressions. No operation
here shuffles, and all of them support streaming DataFrames.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.markup import TokenizedPages
from shelfwise.functions.text import (
    is_percent,
    parse_grouped_int,
    parse_path_id,
    parse_percent,
)
from shelfwise.operators.batches import with_batch_columns
from shelfwise.session import limit_arrow_batches
from shelfwise.shop import Shop, normalize_selector

# Whole pages are sent to Python and parsed in slices of about this size to bound worker memory.
SLICE_BYTES = 4 << 20

_FAILED_EXPR = "html IS NULL AS failed"


def parse_pages(
    pages: DataFrame,
    ddl: str,
    extract_fn: Callable[[TokenizedPages], Sequence],
    keep_html: bool = False,
) -> DataFrame:
    """Add the ``ddl`` columns by applying ``extract_fn`` to ``html``, treating null as empty."""

    def parse_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        html = batch["html"]
        slice_ids = (
            pc.binary_length(html).fill_null(0).to_numpy().cumsum() // SLICE_BYTES
        )
        bounds = [0, *(1 + np.flatnonzero(np.diff(slice_ids))), len(html)]
        slices = [
            extract_fn(TokenizedPages(html[start:stop]))
            for start, stop in pairwise(bounds)
        ]
        return [
            pa.concat_arrays(map(pa.array, chunks))
            for chunks in zip(*slices, strict=True)
        ]

    limit_arrow_batches(pages.sparkSession, SLICE_BYTES)
    # A download can be truncated in the middle of a multi-byte character.
    sanitized_df = pages.withColumn("html", F.make_valid_utf8("html"))
    return with_batch_columns(
        sanitized_df, ddl, parse_batch, consumed=[] if keep_html else ["html"]
    )


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def select_elements(web_pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return one row per page, selector and matching element, with its text and first link.

    All input columns except ``html`` are preserved; ``pos`` is the match's index in document order.
    """
    normalized_selectors = {
        selector: normalize_selector(selector) for selector in selectors
    }
    match_cols = [f"_matches_{i}" for i in range(len(normalized_selectors))]

    def extract_matches(pages: TokenizedPages) -> list[pa.Array]:
        return [
            pages.per_page(
                matches,
                _to_struct_array(
                    content=pages.text(matches), href=pages.first_link(matches)
                ),
            )
            for matches in map(pages.select, normalized_selectors.values())
        ]

    ddl = ", ".join(
        f"{name} array<struct<content string, href string>>" for name in match_cols
    )
    passthrough_cols = web_pages.drop("html").columns
    by_selector = F.explode(
        F.map_from_arrays(F.lit(list(normalized_selectors)), F.array(*match_cols))
    )
    return (
        parse_pages(web_pages, ddl, extract_matches)
        .select(*passthrough_cols, by_selector.alias("selector", "matches"))
        .select(
            *passthrough_cols, "selector", F.posexplode("matches").alias("pos", "match")
        )
        .select(*passthrough_cols, "selector", "pos", "match.*")
    )


def _read_cards(shop: Shop, pages: TokenizedPages) -> list[pa.Array]:
    cards = pages.select(shop.card)
    fields = _to_struct_array(
        href=pages.first_link(cards),
        name=pages.first_text(cards, shop.product_name),
        brand=pages.first_text(cards, shop.brand),
        price=pages.first_text(cards, shop.price),
        reviews=pages.first_text(cards, shop.review_count),
    )
    return [pages.per_page(cards, fields)]


def parse_listing_pages(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Return one row per fetch, with the raw text of its ``cards`` and a ``failed`` flag.

    Fields are looked up within their card, so a missing field never misaligns the others.
    """
    return parse_pages(
        listing_pages.drop("page").selectExpr("*", _FAILED_EXPR),
        "cards array<struct<href string, name string, brand string, price string, reviews string>>",
        partial(_read_cards, shop),
    )


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one typed row per card, or a single row if a page has no cards.

    Invalid rows get a rejection ``reason``.
    """
    cards = pages.select(
        "*", F.posexplode_outer("cards").alias("card_pos", "card")
    ).select(
        "fetch_id",
        "card_pos",
        parse_path_id(F.col("card.href")).alias("pdt_id"),
        F.col("card.name").alias("product_name"),
        F.col("card.brand").alias("brand_name"),
        parse_grouped_int(F.col("card.price")).alias("price"),
        parse_grouped_int(F.coalesce("card.reviews", F.lit("0"))).alias("review_num"),
        F.col("fetched_at").alias("crawled_at"),
        "url",
        "card.href",
        "failed",
    )
    reason = (
        F.when(F.col("failed"), "no_html")
        .when(F.isnull("card_pos"), "no_cards")
        .when(F.isnull("pdt_id"), "no_product_id")
    )
    return cards.withColumn("reason", reason).drop("failed")


def extract_cards(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Parse listing pages and return the ``explode_cards`` rows for every fetch."""
    return explode_cards(parse_listing_pages(listing_pages, shop))


def accepted_cards(cards: DataFrame) -> DataFrame:
    """Filter the output of ``extract_cards`` to valid product listings."""
    return cards.filter(F.isnotnull("pdt_id")).drop("url", "href", "reason")


def _read_links(shop: Shop, pages: TokenizedPages) -> list[pa.Array]:
    cards = pages.select(shop.card)
    return [pages.per_page(cards, pages.first_link(cards))]


def extract_product_ids(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Replace ``html`` with ``products``: the position and id of each card that has an id."""
    cards = F.transform(
        "links",
        lambda href, pos: F.struct(
            pos.alias("card_pos"), parse_path_id(href).alias("pdt_id")
        ),
    )
    products = F.filter(cards, lambda card: card["pdt_id"].isNotNull())
    pages = parse_pages(
        listing_pages, "links array<string>", partial(_read_links, shop)
    )
    return pages.withColumn("products", products).drop("links")


def count_cards(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Add ``n_cards``, the number of cards on each page, including invalid ones."""
    return parse_pages(
        listing_pages,
        "n_cards int",
        lambda pages: [pages.count(shop.card)],
        keep_html=True,
    )


def _read_field_lists(shop: Shop, pages: TokenizedPages) -> list[pa.Array]:
    *fields, boxes = map(
        pages.select, (shop.product_name, shop.brand, shop.price, shop.review_box)
    )
    texts = [pages.per_page(matches, pages.text(matches)) for matches in fields]
    review_counts = pages.first_text(boxes, shop.review_count)
    box_contents = _to_struct_array(
        n_nodes=pages.child_counts(boxes), text=review_counts
    )
    return [*_read_links(shop, pages), *texts, pages.per_page(boxes, box_contents)]


def zip_field_lists(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Return one row per product name, zipped by position with the id, brand, price and review box.

    Use this for pages whose fields are not nested in their cards. The shop renders zero reviews
    as a review box with a single child node.
    """
    field_lists_df = parse_pages(
        listing_pages.select("fetch_id", "html"),
        "href array<string>, name array<string>, brand array<string>, price array<string>,"
        " box array<struct<n_nodes bigint, text string>>",
        partial(_read_field_lists, shop),
    )
    zipped = F.arrays_zip("href", "name", "brand", "price", "box")
    exploded_df = field_lists_df.select(
        "fetch_id", F.posexplode(zipped).alias("pos", "entry")
    )
    review_count = parse_grouped_int(F.col("entry.box.text"))
    return exploded_df.filter(F.isnotnull("entry.name")).select(
        "fetch_id",
        "pos",
        parse_path_id(F.col("entry.href")).alias("pdt_id"),
        F.col("entry.name").alias("product_name"),
        F.col("entry.brand").alias("brand_name"),
        parse_grouped_int(F.col("entry.price")).alias("price"),
        F.when(F.col("entry.box.n_nodes") == 1, 0)
        .otherwise(review_count)
        .alias("review_num"),
    )


def audit_field_counts(listing_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Count the cards and each kind of field per fetch, and report whether the counts match."""
    fields = {
        "n_names": shop.product_name,
        "n_brands": shop.brand,
        "n_prices": shop.price,
        "n_boxes": shop.review_box,
    }
    counts_df = parse_pages(
        listing_pages.selectExpr("fetch_id", "html", _FAILED_EXPR),
        ", ".join(["links array<string>", *(f"{name} int" for name in fields)]),
        lambda pages: [*_read_links(shop, pages), *map(pages.count, fields.values())],
    )
    n_cards = F.size("links")
    return counts_df.select(
        "fetch_id",
        n_cards.alias("n_cards"),
        F.size(F.filter("links", lambda href: parse_path_id(href).isNull())).alias(
            "n_rejected"
        ),
        *fields,
        F.when(F.col("failed"), "failed")
        .when(n_cards == 0, "empty")
        .when(
            (F.least(*fields) < n_cards) | (F.greatest(*fields) > n_cards), "misaligned"
        )
        .otherwise("ok")
        .alias("status"),
    )


def _read_surveys(shop: Shop, pages: TokenizedPages) -> list[pa.Array]:
    blocks = pages.select(shop.survey_block)
    questions = pages.first_text(blocks, shop.question)
    block_idx, answers = pages.within(blocks, shop.answer)
    texts = _to_struct_array(
        question=questions.take(block_idx),
        response=pages.first_text(answers, shop.response),
        share=pages.first_text(answers, shop.percent),
    )
    return [
        pages.per_page(blocks, questions.is_valid()),
        pages.per_page(blocks[block_idx], texts),
    ]


def extract_surveys(product_pages: DataFrame, shop: Shop = Shop()) -> DataFrame:
    """Return one row per fetch, with its ``answers`` in page order and any rejection ``reason``.

    Any validation failure rejects the whole page, since a partial survey would give wrong scores.
    """
    pages = parse_pages(
        product_pages.selectExpr("*", _FAILED_EXPR),
        "titled array<boolean>,"
        " texts array<struct<question string, response string, share string>>",
        partial(_read_surveys, shop),
    )
    answers = F.transform(
        "texts",
        lambda answer: F.struct(
            answer["question"].alias("review_detailquestion"),
            answer["response"].alias("response"),
            parse_percent(answer["share"]).alias("response_percent"),
        ),
    )
    reason = (
        F.when(F.col("failed"), "no_html")
        .when(F.array_contains("titled", False), "no_question")
        .when(F.exists("texts.response", F.isnull), "no_response")
        .when(F.exists("texts.share", F.isnull), "no_percent")
        .when(~F.forall("texts.share", is_percent), "bad_percent")
    )
    derived_cols = {"n_answers": F.size("texts"), "answers": answers, "reason": reason}
    return pages.withColumns(derived_cols).drop("titled", "texts")


def is_answered() -> Column:
    """Return a predicate for accepted ``extract_surveys`` rows with at least one answer."""
    return F.isnull("reason") & (F.col("n_answers") > 0)


def accepted_answers(surveys: DataFrame) -> DataFrame:
    """Explode the accepted pages from ``extract_surveys`` into one row per answer."""
    answers = surveys.select(
        "fetch_id",
        "pdt_id",
        F.col("fetched_at").alias("crawled_at"),
        F.posexplode(F.when(F.isnull("reason"), F.col("answers"))).alias(
            "response_pos", "answer"
        ),
    )
    return answers.select(
        "fetch_id", "response_pos", "pdt_id", "answer.*", "crawled_at"
    )

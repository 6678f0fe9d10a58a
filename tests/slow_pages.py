"""Naive reference implementation of page extraction, using a tree built with ``html.parser``."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from tests.helpers import table_rows

VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def matches(self, selector_parts: list[str]) -> bool:
        tag, _, class_name = selector_parts[-1].partition(".")
        classes = re.split(r"[ \t\n\f\r]", self.attributes.get("class") or "")
        if self.tag != tag or (class_name and class_name not in classes):
            return False
        return len(selector_parts) == 1 or self.parent.matches(selector_parts[:-1])

    def select(self, selector: str) -> list["Element"]:
        selected = []
        for child in self.children:
            if isinstance(child, Element):
                selected += [child] * child.matches(
                    selector.split(" > ")
                ) + child.select(selector)
        return selected

    def nearest(self, selector: str) -> "Element | None":
        ancestor = self.parent
        while ancestor and not ancestor.matches(selector.split(" > ")):
            ancestor = ancestor.parent
        return ancestor

    def first_text(self, selector: str) -> str | None:
        return next((element.text for element in self.select(selector)), None)

    @property
    def link(self) -> str | None:
        return next(
            (element.attributes.get("href") for element in self.select("a")), None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("")

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs}, self.open)
        self.open.children.append(element)
        if tag not in VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.open = element.parent

    def handle_data(self, data):
        children = self.open.children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.open.children.append(Element("!"))

    handle_decl = handle_pi = handle_comment


@cache
def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    # Drop a truncated trailing tag, as browsers do; older Python versions would parse it as text.
    builder.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    builder.close()
    return builder.root


def number(text: str | None) -> int | None:
    digits = (text or "").replace(",", "").strip(" \t\n\v\f\r")
    return int(digits) if re.fullmatch("[0-9]{1,18}", digits) else None


def product_id(card: Element) -> str | None:
    digits = (card.link or "").split("/")[-1]
    return str(int(digits)) if re.fullmatch("[0-9]{1,18}", digits) else None


def card_elements(page: Element) -> list[Element]:
    return page.select("div.thumbnail_list > ul > li")


def parse_listing_fetch(fetch: dict) -> list[tuple]:
    """Return a listings table row for each card in the fetch that has a valid product ID."""
    return [
        (
            fetch["fetch_id"],
            pos,
            product_id(card),
            card.first_text("div.ellipsis"),
            card.first_text("div.brand"),
            number(card.first_text("span.discount_price")),
            (
                number(card.first_text("div.review_count"))
                if card.select("div.review_count")
                else 0
            ),
            fetch["fetched_at"],
        )
        for pos, card in enumerate(card_elements(parse(fetch["html"])))
        if product_id(card)
    ]


def parse_survey_fetch(fetch: dict) -> tuple[str | None, list[tuple]]:
    """Return ``(None, survey_rows)`` for a valid product fetch, or ``(reason, [])`` if rejected."""
    blocks = parse(fetch["html"]).select("div.pdt_review--score")
    raw_answers = [
        (block.first_text("h5"), answer.first_text("strong"), answer.first_text("em"))
        for answer in parse(fetch["html"]).select("div.pdt_review--per")
        if (block := answer.nearest("div.pdt_review--score"))
    ]
    percent_matches = [
        re.fullmatch(r"\s*(\d+)\s*%\s*", text or "", re.ASCII)
        for _, _, text in raw_answers
    ]
    rejection_checks = {
        "no_html": fetch["html"] is None,
        "no_question": not all(block.select("h5") for block in blocks),
        "no_response": any(response is None for _, response, _ in raw_answers),
        "no_percent": any(text is None for _, _, text in raw_answers),
        "bad_percent": not all(percent_matches),
    }
    for reason, failed in rejection_checks.items():
        if failed:
            return reason, []
    return None, [
        (
            fetch["fetch_id"],
            pos,
            fetch["pdt_id"],
            *texts[:2],
            float(match[1]),
            fetch["fetched_at"],
        )
        for pos, (texts, match) in enumerate(
            zip(raw_answers, percent_matches, strict=True)
        )
    ]


def read_fetches(data_dir: str, table_name: str) -> list[dict]:
    """Return the rows of a page table, oldest first."""
    return sorted(
        table_rows(data_dir, table_name),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )


def all_cards(data_dir: str) -> list[tuple]:
    return [
        card
        for fetch in read_fetches(data_dir, "listing_pages")
        for card in parse_listing_fetch(fetch)
    ]


def all_answers(data_dir: str) -> list[tuple]:
    return [
        row
        for fetch in read_fetches(data_dir, "product_pages")
        for row in parse_survey_fetch(fetch)[1]
    ]


def get_latest_surveys(data_dir: str) -> dict[str, list[tuple]]:
    """Return the answers from the latest non-empty survey for each product."""
    surveys = (
        (fetch["pdt_id"], parse_survey_fetch(fetch)[1])
        for fetch in read_fetches(data_dir, "product_pages")
    )
    return {pdt_id: answers for pdt_id, answers in surveys if answers}

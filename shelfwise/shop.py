"""Shop configuration: URL patterns and the CSS selectors used to extract each field."""

import re
from dataclasses import astuple, dataclass, fields


def normalize_selector(selector: str) -> str:
    """Validate ``selector`` and return the canonical form used for element matching."""
    matches = [
        re.fullmatch(r"\s*([\w-]+)(\.[\w-]+|)\s*", part) for part in selector.split(">")
    ]
    if not all(matches):
        raise ValueError(
            f"{selector!r} is not tag or tag.class, or a chain of them joined by '>'"
        )
    return " > ".join(match[1].lower() + match[2] for match in matches)


@dataclass(frozen=True, kw_only=True)
class Selectors:
    """CSS selectors for product cards on listing pages and review surveys on product pages."""

    card: str = "div.thumbnail_list > ul > li"
    product_name: str = "div.ellipsis"
    brand: str = "div.brand"
    price: str = "span.discount_price"
    review_box: str = "div.review_box"
    review_count: str = "div.review_count"

    survey_block: str = "div.pdt_review--score"
    question: str = "h5"
    answer: str = "div.pdt_review--per"
    response: str = "strong"
    percent: str = "em"

    def __post_init__(self):
        for field in fields(Selectors):
            object.__setattr__(
                self, field.name, normalize_selector(getattr(self, field.name))
            )

    @property
    def selectors(self) -> tuple[str, ...]:
        """All selector values, which together determine the parser's output for a page."""
        return astuple(self)[: len(fields(Selectors))]


@dataclass(frozen=True, kw_only=True)
class Shop(Selectors):
    """A shop's name, URL patterns and selectors.

    The URL for page n of a category is its ``base_url`` + ``page_parameter`` + n. A product's URL
    is ``product_url_prefix`` + its ID.
    """

    name: str = "shop"
    page_parameter: str = "?page="
    product_url_prefix: str = "https://shop.example/Product/"

    def __post_init__(self):
        super().__post_init__()
        if not re.fullmatch(r"[^\W_][\w.-]*", self.name):
            raise ValueError(
                f"a shop's name becomes that of a folder, which {self.name!r} cannot"
            )

"""The element finder agrees with a tree built by the standard library's parser."""

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.functions.markup import TokenizedPages
from tests import slow_pages

# Made-up fragments of broken markup, which the property test strings together at random.
FRAGMENTS = [
    *(
        "<div>",
        "<div class='a b'>",
        "<DIV CLASS=a>",
        '<div class="ab">',
        "</div>",
        "</DIV >",
    ),
    *(
        "<ul>",
        "</ul>",
        "<li>",
        "</li>",
        "<b>",
        "</b>",
        "<br>",
        "<br/>",
        "</br>",
        "<div/>",
    ),
    *('<a href="/1?x&amp;y&z=2">', "<a href=/2/>", "<a>", "<a href>", "</a>"),
    *(
        '<img alt="<div>">',
        '<div title="class=a">',
        "<div class=a />",
        '<div class="&#97;">',
    ),
    *("<!-- <div class=a> -->", "<!DOCTYPE html>", "<?xml ?>", "<style>li{}</style>"),
    *('<script>"</div><li>"</script>', "<SCRIPT type=x><b></SCRIPT >"),
    *("text ", " ", "\n", "가나", "&amp;", "&#x25;", "1 < 2 ", "a > b "),
]
SELECTORS = ["div", "div.a", "ul > li", "div.a > ul > li", "a"]


def make_sliced_pages(*html):
    """The pages as a slice of a longer array, as a task gets them."""
    return TokenizedPages(pa.array(["<div>before", *html, "a>"], pa.string())[1:-1])


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_finds_what_parsed_trees_hold(batch):
    pages = make_sliced_pages(*batch)
    trees = list(map(slow_pages.parse, batch))
    for selector in SELECTORS:
        found, expected = pages.select(selector), [
            tree.select(selector) for tree in trees
        ]
        assert list(pages.count(selector)) == list(map(len, expected))
        n_items = np.bincount(pages.within(found, "li")[0], minlength=len(found))
        for values, describe in [
            (pages.text(found), lambda element: element.text),
            (pages.first_link(found), lambda element: element.link),
            (pages.first_text(found, "b"), lambda element: element.first_text("b")),
            (pages.child_counts(found), lambda element: len(element.children)),
            (
                n_items,
                lambda e, s=selector: [li.nearest(s) for li in e.select("li")].count(e),
            ),
        ]:
            described = [list(map(describe, elements)) for elements in expected]
            assert pages.per_page(found, values).to_pylist() == described


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<div><b>open</div>after", ["open"]),
        ("<div>until the page ends", ["until the page ends"]),
        ("<div>cut<", ["cut<"]),
        ("<div>cut<div cla", ["cut"]),
        ('<div>cut<div title="a > b', ["cut"]),
        ("<div>cut<!-- never closed <div>", ["cut"]),
        ("<div>cut<script>never closed <div>", ["cut"]),
        ("<div>stray</p> end</div>", ["stray end"]),
        pytest.param(
            f"<div>&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"], id="long entities"
        ),
    ],
)
def test_broken_downloads(html, texts):
    pages = make_sliced_pages(html, 'b">--></script><div>next page</div>')
    assert pages.text(pages.select("div")).to_pylist() == [*texts, "next page"]


def test_query_parameters_are_not_taken_for_entities():
    pages = make_sliced_pages('<p><a href="?a&amp;b&copy=1&notice">')
    assert pages.first_link(pages.select("p")).to_pylist() == ["?a&b&copy=1&notice"]


@pytest.mark.parametrize(
    "unit",
    ["<p>", "<p></b>", '<a b="', "<!--", "<", "<script ", "<a =' ", "a", " ", "="],
)
def test_hostile_pages_take_linear_time(unit):
    started = time.perf_counter()
    make_sliced_pages("<b" + unit * 100_000, unit * 100_000).select("p > p")
    assert time.perf_counter() - started < 5


def test_deeply_nested_matches_take_linear_time_and_memory():
    depth, started = 150_000, time.perf_counter()
    pages = make_sliced_pages("<p><br>" * depth + "x&amp;")
    found = pages.select("p")
    tracemalloc.start()
    texts = pages.text(found)
    n_children = pages.child_counts(found)
    owners, _ = pages.within(found, "br")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert texts.to_pylist() == ["x&"] * depth and (n_children == 2).all()
    assert (owners == np.arange(depth)).all()
    assert peak_bytes < 100e6 and time.perf_counter() - started < 10

"""Tests for licence matching on synthetic documents, with size bounds checked by brute force."""

import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.license_templates import TEMPLATES, Template
from shelfwise.llm.licenses import _Matcher, scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_docs,
    make_prose,
    texts_frame,
)


def test_matches_every_template_in_rewrapped_comment():
    matcher = _Matcher(TEMPLATES, 0.8)
    for template in TEMPLATES:
        comment = "\n * ".join(
            textwrap.wrap(template.text.upper(), 60, break_long_words=False)
        )
        (match,) = matcher.matches(
            f"{make_prose(1, 30)}\n/* {comment} */\n{make_prose(2, 30, 'fr')}"
        )
        assert match[:4] == (template.license, template.kind, 1.0, 30)


def test_scan_handles_variant_multiple_and_missing_notices(spark):
    mit_text = next(
        template.text for template in TEMPLATES if template.license == "MIT"
    )
    expected = {
        mit_text.replace("THE AUTHORS", "MADE-UP CORP").replace(
            "free of charge,", ""
        ): ["MIT"],
        "This page is published under the ＭＩＴ licence": ["MIT"],
        "Licensed under CC BY-NC 4.0. Released under the ISC License.": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        f"{LONG_TEXT} All rights reserved": ["LicenseRef-All-Rights-Reserved"],
        "The rights of all are reserved, and she was licensed under the law of MIT.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    actual = collect_sorted_docs(scan_licenses(texts_frame(spark, list(expected))))
    for row, license_names in zip(actual, expected.values(), strict=True):
        assert [match.license for match in row.license_matches] == license_names
        assert row.license == next(iter(license_names), None)


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
        (
            "This file is available under the Mozilla Public License Version 1.1",
            "MPL-1.1",
        ),
        (
            "Photo licensed under a Creative Commons Attribution 2.5 License",
            "CC-BY-2.5",
        ),
        ("// Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ],
)
def test_distinguishes_older_versions_and_similarly_named_licenses(notice, name):
    (match,) = _Matcher(TEMPLATES, 0.8).matches(
        f"{make_prose(1, 30)}\n{notice}\n{make_prose(2, 30)}"
    )
    assert (match.license, match.dice) == (name, 1.0)


words = st.lists(st.sampled_from("abcd"), min_size=2, max_size=14)


@settings(max_examples=500, deadline=None, database=None)
@given(words, words, st.sampled_from([0.5, 0.8, 1.0]))
def test_size_bounds_cause_no_false_negatives(template, text, min_dice):
    template_bigrams = Counter(pairwise(template))

    def dice(start, end):
        bigrams = Counter(pairwise(text[start:end]))
        return (
            2
            * (bigrams & template_bigrams).total()
            / (bigrams.total() + template_bigrams.total())
        )

    matcher = _Matcher(
        [Template("Made-up", "permissive", " ".join(template))], min_dice
    )
    matches = matcher.matches(" ".join(text))
    best_dice = max(
        dice(start, end) for start, end in combinations(range(len(text) + 1), 2)
    )
    assert bool(matches) == (best_dice >= min_dice)
    for match in matches:
        assert (
            min_dice
            <= match.dice
            == dice(match.first_word, match.first_word + match.n_words)
        )


def test_rejects_unknown_license_kind(spark):
    with pytest.raises(ValueError, match="kind"):
        scan_licenses(
            texts_frame(spark, []), [Template("Made-up", "lenient", "do as you like")]
        )


def test_detects_licenses_in_supplied_corpus(spark, shop_dir, documents):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        ",".join(name for name, marker in markers.items() if marker in doc["text"])
        for doc in documents
    ]
    actual = collect_sorted_docs(queries.document_licenses(spark, shop_dir))
    assert [row.all_licenses for row in actual] == expected and any(expected)

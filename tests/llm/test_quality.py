"""Tests for the quality rules against a Python reference, and the classifier on held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.quality_classifier import fit_quality_classifier, score_quality
from shelfwise.llm.quality_rules import apply_quality_rules, language_references
from shelfwise.session import create_local_frame
from tests.helpers import table_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    LANGUAGE_PROFILES,
    collect_sorted_docs,
    make_prose,
    texts_frame,
)

# Corruptions that make synthetic text resemble low-quality web content.
TEXT_CORRUPTIONS = {
    "shouting": lambda text: "!! ".join(text.upper().split()),
    "symbols": lambda text: "### ".join(text.split()),
    "keywords": lambda text: " ".join(word for word in text.split() if len(word) > 4),
}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (make_prose(n, 200, lang), lang) for lang in ("en", "fr") for n in range(30)
    ]
    rows += [
        (TEXT_CORRUPTIONS["symbols"](make_prose(n, 200)), "en") for n in range(5)
    ] + [("Zu kurz.", "de")]
    docs_df = create_local_frame(spark, rows, "text string, lang string")
    return language_references(docs_df, n_common_words=8)


def run_quality_rules(spark, references, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    docs_df = create_local_frame(
        spark, rows_with_ids, "doc_id int, text string, lang string"
    )
    return collect_sorted_docs(apply_quality_rules(docs_df, references))


def test_references_contain_common_words_and_ignore_outliers(references):
    by_lang = {row.lang: row for row in references.collect()}
    assert set(by_lang) == {"en", "fr", None}
    assert set(by_lang["fr"].common_words) == set(LANGUAGE_PROFILES["fr"][0].split())
    assert (
        sum(by_lang["en"].word_shares) == pytest.approx(1)
        and by_lang["en"].char_shares[-1] < 0.001
    )


def test_base_measures_match_brute_force(spark, references):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#\t"], k=n)) for n in range(0, 120, 2)
    ]
    unique_words = [f"w{n}" for n in range(40)]
    texts += [" ".join([*"abcde", *unique_words[:n], *"abcde"]) for n in (39, 40)]
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT]
    actual = run_quality_rules(spark, references, [(text, "en") for text in texts])
    for row, expected in zip(
        actual, map(brute_force.base_measures, texts), strict=True
    ):
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_distances_match_jensen_shannon_formula(spark, references):
    text = "Été 42 the\nof the, #x"
    (row,) = run_quality_rules(spark, references, [(text, "en")])
    english_reference = references.filter("lang = 'en'").first()
    word_counts = Counter(text.split())
    common_word_counts = [word_counts[word] for word in english_reference.common_words]
    assert (row.char_distance, row.word_distance) == pytest.approx(
        (
            brute_force.jensen_shannon(
                [11, 5, 1, 2, 1, 1], english_reference.char_shares
            ),
            brute_force.jensen_shannon(
                [*common_word_counts, 4], english_reference.word_shares
            ),
        )
    )


def test_rules_report_expected_rejection_reasons(spark, references):
    clean_text = make_prose("clean", 400)
    expected_reasons = {
        (clean_text, "en"): None,
        (clean_text, None): None,
        (clean_text, "de"): None,
        (clean_text, "fr"): "words",
        (make_prose("short", 20), "fr"): None,
        (TEXT_CORRUPTIONS["keywords"](clean_text), "en"): "words",
        (TEXT_CORRUPTIONS["shouting"](clean_text), "en"): "characters",
        (TEXT_CORRUPTIONS["symbols"](clean_text), None): "characters",
        ("A B C D E F G H I J K", "en"): None,
        (clean_text + " " + clean_text, "en"): "repetitive",
        (None, "en"): "short",
    }
    actual = run_quality_rules(spark, references, list(expected_reasons))
    assert [(row.reason, row.kept) for row in actual] == [
        (r, not r) for r in expected_reasons.values()
    ]


def labelled_results(shop_dir, rows):
    labels = {row["doc_id"]: row["quality"] for row in table_rows(shop_dir, "labels")}
    return [(row, labels[row.doc_id]) for row in rows if row.doc_id in labels]


def test_rules_on_supplied_corpus(spark, shop_dir, documents):
    actual = collect_sorted_docs(queries.quality_verdicts(spark, shop_dir))
    expected = [
        tuple(brute_force.base_measures(doc["text"]).values()) for doc in documents
    ]
    assert [row[1:7] for row in actual] == expected
    pairs = [
        pair for pair in labelled_results(shop_dir, actual) if not pair[0].base_failed
    ]
    assert np.mean([row.kept for row, label in pairs if label]) >= 0.99
    assert np.mean([row.kept for row, label in pairs if not label]) <= 0.1


def test_classifier_metrics_on_held_out_labels(spark, shop_dir):
    actual = queries.quality_scores(spark, shop_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    pairs = [
        (row.score, label)
        for row, label in labelled_results(shop_dir, actual)
        if row.held_out
    ]
    scores, labels = np.array(pairs).T
    assert np.mean((scores >= 0.5) == labels) >= 0.93
    assert np.mean(scores[labels == 1][:, None] > scores[labels == 0]) >= 0.95
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def fit_classifier(spark, texts, labels):
    labels_df = create_local_frame(spark, enumerate(labels), "doc_id long, quality int")
    return fit_quality_classifier(texts_frame(spark, texts), labels_df)


def test_classifier_scores_full_text(spark):
    corrupt = TEXT_CORRUPTIONS["symbols"]
    texts = [
        make_prose(n, 150) if n % 2 else corrupt(make_prose(n, 150)) for n in range(60)
    ]
    clean_text = make_prose("good", 300)
    corrupted_text = corrupt(make_prose("bad", 300))
    docs_df = texts_frame(
        spark,
        [corrupted_text + clean_text * 30, clean_text + corrupted_text * 30, None, ""],
    )
    actual = collect_sorted_docs(
        score_quality(docs_df, fit_classifier(spark, texts, [0, 1] * 30))
    )
    assert actual[0].quality_score > 0.8 and actual[1].quality_score < 0.2
    assert actual[2][2:] == actual[3][2:] and actual[2].advantage == 0


@pytest.mark.parametrize(
    ("labels", "signs"),
    [([None, 7], [0, 0]), ([1, 1], [1, 1]), ([0, None], [-1, -1]), ([1, 0], [1, -1])],
)
def test_classifier_handles_few_or_no_valid_labels(spark, labels, signs):
    texts = [make_prose(1, 90), TEXT_CORRUPTIONS["symbols"](make_prose(2, 90))]
    score = fit_classifier(spark, texts, labels).scorer()
    assert [np.sign(score(text.encode())[1] - 0.5) for text in texts] == signs

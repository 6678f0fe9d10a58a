"""Test language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.language_id import (
    N_FEATURES,
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from shelfwise.llm.sampling import label_counts, sample_per_label
from shelfwise.session import create_local_frame
from tests.llm.corpora import (
    LANGUAGE_PROFILES,
    collect_sorted_docs,
    make_prose,
    texts_frame,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_prose(n, 60, lang), lang) for lang in LANGUAGE_PROFILES for n in range(40)
    ]
    return create_local_frame(
        spark, [*rows, (None, "xx"), ("123", "xx")], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_fits_one_classifier_per_language_family(model):
    members = {
        family: classifier.entrants for family, classifier in model.within.items()
    }
    assert members == {
        "germanic": ("de", "en", "nl"),
        "romance": ("fr",),
        "ko": ("ko",),
    }
    assert [len(clf.machines) for clf in (model.between, *model.within.values())] == [
        3,
        3,
        0,
        0,
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [lang for lang in LANGUAGE_PROFILES for _ in range(20)]
    texts = [make_prose(("new", n), 6 + n, lang) for n, lang in enumerate(expected)]
    predictions = collect_sorted_docs(
        identify_languages(texts_frame(spark, texts), model)
    )
    assert [row.lang_pred for row in predictions] == expected
    assert all(0.5 < row.lang_score <= 1 for row in predictions)


def test_prediction_uses_full_text(model):
    text = make_prose("start", 2_000, "de") * 70 + make_prose("rest", 2_000, "fr") * 700
    assert model.predict(text)[0] == "fr"


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        "12 + 34 = 46 …",
        "Это совсем другой язык",
        make_prose(1, 9),
        make_prose(2, 9, "de"),
    ]
    docs = texts_frame(spark, texts)
    assert [row[2:4] for row in collect_sorted_docs(identify_languages(docs, model))][
        :3
    ] == [("und", 0)] * 3
    assert [
        row.doc_id for row in collect_sorted_docs(filter_by_language(docs, model))
    ] == [4, 5]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["de"]).collect()
    ] == [5]


def test_model_is_invariant_to_row_order_partitioning_and_duplicates(labelled, model):
    refitted = fit_language_model(labelled.union(labelled).repartition(3))
    assert np.array_equal(refitted.between.machines, model.between.machines)


def test_ties_resolve_to_first_class():
    classifier = OneVsOneClassifier(("a", "b", "c"), np.zeros((3, N_FEATURES)))
    assert classifier.winner(np.ones(N_FEATURES)) == ("a", pytest.approx(1 / 3))


def test_fits_with_one_or_zero_languages(spark, labelled):
    assert fit_language_model(labelled.filter("lang = 'fr'")).predict("any")[:2] == (
        "fr",
        1,
    )
    empty_model = fit_language_model(labelled.filter("lang = 'xx'"))
    assert empty_model.predict("any")[:2] == ("und", 0)
    assert (
        filter_by_language(texts_frame(spark, ["any", "1", None]), empty_model).count()
        == 1
    )


def test_sample_size_is_capped_for_skewed_labels(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 7, 'rare', 'usual') AS label", "id % 9000 AS k"
    )
    sample = sample_per_label(df, label_counts(df, "k"), "k", 100)
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 7, "usual": 100}


def test_held_out_accuracy_on_sample_corpus(spark, shop_dir, documents):
    predictions = collect_sorted_docs(queries.document_languages(spark, shop_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    pairs = zip(predictions, documents, strict=True)
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        >= 0.99
    )

"""Test phrase and proximity search against a brute-force n-gram scan."""

import random

import pytest

from shelfwise.llm import queries, steps
from shelfwise.llm.decontamination import (
    build_index,
    find_matches,
    flag_contamination,
    read_index,
)
from shelfwise.session import create_local_frame
from tests.helpers import assert_same_rows, table_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_docs,
    make_prose,
    texts_frame,
)


def items_frame(spark, items):
    return create_local_frame(spark, items, "item_id long, text string")


def test_flags_contamination_in_edge_case_inputs(spark):
    question = make_prose("question", 25).lower().replace(".", "")
    words = question.split()
    items = [
        *((n, question) for n in (10, 9, 9)),
        *enumerate(
            [None, "", "?!", "the", "the " * 12, "ÉTÉ été", "same LINE"], start=20
        ),
        (None, "zero byte"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "-\n".join(words).upper(),
        " ".join(words[:9]),
        " ".join([*words[:10], "then", *words[12:]]),
        " ".join([*words[:5], "quite", *words[5:10]]).replace("the ", "the, "),
        "été ÉTÉ",
    ]
    actual = collect_sorted_docs(
        flag_contamination(texts_frame(spark, texts), items_frame(spark, items))
    )
    expected = brute_force.contamination(texts, items)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    assert [row.near_item_ids for row in actual[-4:]] == [[], [], [9, 10], []]


@pytest.mark.parametrize(
    ("slop", "broadcast_rows"), [(0, 0), (3, steps.MAX_BROADCAST_ROWS)]
)
def test_saved_index_finds_all_matches(
    spark, tmp_path, monkeypatch, slop, broadcast_rows
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(slop)

    def make_text(n):
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=n))

    texts = [make_text(n) for n in range(0, 300, 20)]
    items = [(n, make_text(n % 9)) for n in range(20)]
    build_index(texts_frame(spark, texts), f"{tmp_path}/index")
    index = read_index(spark, f"{tmp_path}/index")
    expected = [
        (doc_id, item_id, *occurrence)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for ngram in set(brute_force.windows(item.split(), 4))
        for occurrence in brute_force.find_sloppy_matches(text.split(), ngram, slop)
    ]
    assert_same_rows(
        find_matches(index, items_frame(spark, items), 4, slop).drop("tag"), expected
    )


def test_matches_brute_force_on_sample_corpus(spark, shop_dir, documents):
    items = [tuple(item.values()) for item in table_rows(shop_dir, "benchmark")]
    reference = brute_force.contamination([doc["text"] for doc in documents], items)
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            brute_force.sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference
    ]
    actual = collect_sorted_docs(queries.benchmark_contamination(spark, shop_dir))
    assert [row[1:6] for row in actual] == expected and any(
        row.contaminated for row in actual
    )

"""Test the Jaccard similarity join against a brute-force comparison of all overlapping pairs."""

import random
from itertools import combinations

import pytest

from shelfwise.llm import jaccard, queries, shingles
from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import SimilarityConfig
from shelfwise.session import create_local_frame
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, make_prose, texts_frame


def mutated_texts(seed, n_texts):
    """Generate texts from a small vocabulary, most of them minor edits of an earlier text."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        if not texts or rng.random() < 0.1:
            texts.append(rng.choices("abcdefgh", k=rng.choice([1, 3, 8, 30, 90])))
            continue
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "abcdEFGH", k=rng.randrange(3)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("threshold", "width", "n_orders"), [("0.8", 5, 3), ("0.7", 2, 6)]
)
def test_groups_and_links_match_brute_force(
    spark, monkeypatch, threshold, width, n_orders
):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 2_000)
    texts = [*mutated_texts(width, 500), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    config = SimilarityConfig(float(threshold), width, n_orders)
    joined = jaccard.jaccard_join(texts_frame(spark, texts), config)
    expected = brute_force.jaccard_groups(list(enumerate(texts)), threshold, width)
    assert_same_rows(joined.members.select("doc", "n_shingles", "leader.doc"), expected)
    for *doc_ids, similarity in joined.links.collect():
        left, right = (
            brute_force.shingle_set(texts[doc_id], width) for doc_id in doc_ids
        )
        assert float(threshold) <= similarity == len(left & right) / len(left | right)


def test_all_links_returns_every_similar_pair_of_distinct_texts(spark):
    texts = sorted(set(mutated_texts(0, 300)) - {""})
    sets = enumerate(map(brute_force.shingle_set, texts))
    pairs = combinations(sets, 2)
    expected = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    links = jaccard.jaccard_join(texts_frame(spark, texts), all_links=True).links
    assert_same_rows((sorted(link[:2]) for link in links.collect()), expected)


def test_grouping_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{n}" for n in range(104)]
    full, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (5, full),
        (None, at_threshold.upper()),
        (3, below_threshold),
        (3, "Éa b"),
        (2, "éa b"),
    ]
    rows += [
        (None, "alone"),
        (7, "a  b"),
        (7, "a  b"),
        (8, "A\nB"),
        (9, ""),
        (9, ""),
        (10, None),
    ]
    docs = create_local_frame(spark, rows, "doc_id long, text string")
    grouped = jaccard.group_near_duplicates(docs).drop("text")
    assert_same_rows(grouped, brute_force.jaccard_groups(rows))
    assert_same_rows(
        jaccard.drop_near_duplicates(docs), [rows[0], *rows[2:7], *rows[9:]]
    )


def test_comparison_count_is_linear_for_large_duplicate_clusters(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    page = make_prose("page", 120)
    footer = make_prose("footer", 30)
    texts = [f"{page} visitor {n} of {n % 40}" for n in range(1_500)] + [page] * 1_500
    texts += [f"{make_prose(n, 8)} {footer}" for n in range(1_500)]
    deduplicated = jaccard.drop_near_duplicates(texts_frame(spark, texts))
    assert sorted(
        row.doc_id for row in deduplicated.filter("doc_id < 3000").collect()
    ) == [0]
    assert deduplicated.count() > 1_490 and sum(pair_counts) < 2 * len(texts)


def test_long_texts_are_split_on_word_boundaries():
    for text in LONG_TEXT, "x" * 3_000_000, " " * (1 << 20) + "a b":
        assert len(SimilarityConfig().shingles(text.encode())) == len(
            brute_force.shingle_set(text)
        )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = list(range(400))
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((max(nodes[200:]), n) for n in nodes[200:]),
    ]
    actual = connected_components(
        create_local_frame(spark, edges, "a long, b long").repartition(8)
    )
    roots = enumerate(brute_force.connected_component_labels(400, edges))
    assert_same_rows(actual, [(node, root) for node, root in roots if node != root])


def test_matches_brute_force_on_sample_corpus(spark, shop_dir, documents):
    expected = brute_force.jaccard_groups(
        [(doc["doc_id"], doc["text"]) for doc in documents]
    )
    assert_same_rows(queries.near_duplicate_groups(spark, shop_dir), expected)

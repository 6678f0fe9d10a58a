"""Tests that line deduplication removes repeated chunks at any offset and preserves other lines."""

import random
import textwrap
from itertools import accumulate, combinations

import pytest
import xxhash

from shelfwise.llm import queries, steps
from shelfwise.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from shelfwise.session import create_local_frame
from tests.llm.corpora import collect_sorted_docs, make_lines, make_prose, texts_frame


def deduplicate_documents(spark, documents, chunking=ChunkingConfig()):
    docs_df = texts_frame(spark, ["\n".join(lines) for lines in documents])
    return [
        row.text.splitlines()
        for row in collect_sorted_docs(remove_repeated_chunks(docs_df, chunking))
    ]


def chunk_boundary_lines(lines):
    hashes = [xxhash.xxh3_64_intdigest(line.encode()) for line in lines]
    boundaries = ChunkingConfig().cuts(
        hashes, list(accumulate((len(line) + 1 for line in lines), initial=0))
    )
    return {lines[boundary] for boundary in boundaries[1:-1]}


def test_chunk_boundaries_depend_on_content_not_offset():
    passage = [f"entry number {n}" for n in range(2_000)]
    boundaries = chunk_boundary_lines(passage)
    assert len(boundaries) == pytest.approx(len("\n".join(passage)) / 128, rel=0.2)
    for shift in range(1, 6):
        assert (
            chunk_boundary_lines(make_lines(shift, shift) + passage) & set(passage[1:])
            == boundaries
        )


@pytest.mark.parametrize("broadcast_rows", [0, steps.MAX_BROADCAST_ROWS])
def test_removes_shifted_duplicates_and_keeps_first_occurrence(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", broadcast_rows)
    passage = make_lines("passage", 20)
    contexts = [
        (make_lines(("above", n), n % 5), make_lines(("below", n), n % 3))
        for n in range(30)
    ]
    actual = deduplicate_documents(
        spark, [above + passage + below for above, below in contexts]
    )
    assert actual == [passage] + [above + below for above, below in contexts[1:]]


def test_fully_removes_wrapped_duplicates_over_fifty_words(spark):
    texts, expected = [], []
    for n in range(1_020):
        passage = textwrap.wrap(make_prose(("wrapped", n), 51 + n % 20), 30 + n % 51)
        a, b, c, d = ([f"{side} {n} {line}" for line in range(2)] for side in "abcd")
        texts += [a + passage + b, c + passage + d]
        expected += [a + passage + b, c + d]
    assert deduplicate_documents(spark, texts) == expected


def test_fully_removes_long_duplicates_despite_earlier_partial_matches(spark):
    rng = random.Random(0)
    line_pool = [
        make_prose(("stock", n_words), n_words)
        for n_words in (0, 1, 3, 9, 17, 25, 50, 51)
    ]
    texts = [rng.choices(line_pool, k=rng.randrange(2, 25)) for _ in range(300)]
    actual = collect_sorted_docs(
        remove_repeated_chunks(texts_frame(spark, list(map("\n".join, texts))))
    )
    seen = set()
    for lines, row in zip(texts, actual, strict=True):
        required_removals = set()
        optional_removals = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            if (span := tuple(lines[start:end])) in seen:
                if len(" ".join(span).split()) > 50:
                    required_removals.update(range(start, end))
                elif sum(map(bool, span)) > 1 and len("\n".join(span)) + 1 >= 64:
                    optional_removals.update(range(start, end))
            seen.add(span)
        assert (
            required_removals
            <= set(row.removed_lines)
            <= required_removals | optional_removals
        )


def test_fully_removes_matched_blocks_of_short_lines(spark):
    menus = [[f"menu{n:03}-{entry:03}" for entry in range(48)] for n in range(300)]
    texts = [
        [f"above {n} {copy}", *menu, f"below {n} {copy}"]
        for n, menu in enumerate(menus)
        for copy in range(2)
    ]
    actual = deduplicate_documents(spark, texts)
    assert actual[::2] == texts[::2]
    matched = [
        (deduped, original)
        for deduped, original in zip(actual, texts, strict=True)
        if deduped != original
    ]
    assert len(matched) > 250 and all(
        deduped == [original[0], original[-1]] for deduped, original in matched
    )


@pytest.mark.parametrize("n_entries", [48, 200])
def test_match_extends_across_thousands_of_blank_lines(spark, n_entries):
    block = [
        *[""] * 9_000,
        *(f"list-entry-{n:09}" for n in range(n_entries)),
        *[""] * 9_000,
    ]
    texts = [["above", *block, "below"], ["further up", *block, "further down"]]
    assert deduplicate_documents(spark, texts) == [
        texts[0],
        ["further up", "further down"],
    ]


def test_removes_repeated_long_paragraph_but_keeps_isolated_heading(spark):
    heading = make_prose("heading", 14)
    paragraph = make_prose("paragraph", 51)
    texts = [
        [heading, make_prose(n, 9), paragraph, make_prose(-n - 1, 9), "}", "}"]
        for n in range(3)
    ]
    assert deduplicate_documents(spark, texts) == [
        texts[0],
        *(lines[:2] + lines[3:] for lines in texts[1:]),
    ]


def test_removes_duplicates_within_paragraphs_only_in_sentence_mode(spark):
    passage = make_prose("passage", 120)
    above, left, right, below = (make_lines(seed, 4, 12) for seed in range(4))
    texts = [
        [above[0], f"{left[0]} {passage} {right[0]}"],
        [above[1], "", f"{left[1]} {passage} {right[1]}", below[1]],
        [f"{left[2]} {passage}", below[2]],
        [above[3], f"{passage} {right[3]} {passage}"],
    ]
    assert deduplicate_documents(spark, texts) == texts
    assert deduplicate_documents(spark, texts, ChunkingConfig(sentences=True)) == [
        texts[0],
        [above[1], "", f"{left[1]} {right[1]}", below[1]],
        [left[2], below[2]],
        [above[3], right[3]],
    ]


def test_deduplicates_within_a_document(spark):
    passage = make_lines("verse", 6, 30)
    deduped, *short_line_docs = deduplicate_documents(
        spark, [passage * 50, *([line] * 50_000 for line in ("a b", "la"))]
    )
    assert deduped == passage and all(
        0 < len(lines) < 2_000 for lines in short_line_docs
    )


def test_hash_collisions_do_not_remove_lines(spark):
    texts = [make_lines(n, 12, 30) for n in range(10)]
    assert deduplicate_documents(spark, texts, ChunkingConfig(hash_bits=2)) == texts


def test_handles_null_and_duplicate_ids(spark):
    text = "\n".join(make_lines("shared", 4, 30))
    rows = [(None, text), (7, text), (7, text), (9, text), (9, None), (10, "")]
    result_df = remove_repeated_chunks(
        create_local_frame(spark, rows, "doc_id long, text string")
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (10, "", 0, []),
        (7, text, 4, []),
        (7, text, 4, []),
        (9, "", 4, [0, 1, 2, 3]),
        (9, None, 0, []),
        (None, "", 4, [0, 1, 2, 3]),
    ]


def test_removes_only_previously_seen_lines_from_supplied_corpus(
    spark, shop_dir, documents
):
    seen_lines, seen_chunks = set(), set()
    actual = collect_sorted_docs(queries.deduplicated_lines(spark, shop_dir))
    for row, doc in zip(actual, documents, strict=True):
        original, deduped = doc["text"].split("\n"), (
            row.text.split("\n") if row.text else []
        )
        original_iter, duplicate_indices = iter(original), set()
        assert all(line in original_iter for line in deduped)
        assert (
            len(original) - len(deduped) == row.n_removed_lines
            and set(original) - set(deduped) <= seen_lines
        )
        for _, start, n_lines, *_ in ChunkingConfig().chunks(doc["text"].encode()):
            if (chunk := tuple(original[start : start + n_lines])) in seen_chunks:
                duplicate_indices.update(range(start, start + n_lines))
            seen_chunks.add(chunk)
        non_duplicate_lines = (
            line
            for index, line in enumerate(original)
            if index not in duplicate_indices
        )
        assert all(line in non_duplicate_lines for line in deduped)
        seen_lines.update(original)
    assert 50 < sum(row.n_removed_lines > 0 for row in actual) < 200

"""Tests for encoding against unsegmented library output, and attribution against per-character counts."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import bpe, queries, token_counts
from shelfwise.session import create_local_frame
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_docs,
    make_prose,
    texts_frame,
)

# Synthetic fragments that exercise boundary cases in the tokenizer's split pattern.
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85 　'.,:。sa1²é가😀́", "  ", "'ll", "'re", " the"]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_tokens(encoding, text, segment_chars):
    assert "".join(bpe.split_into_segments(text, segment_chars)) == text
    assert list(
        bpe.encode_text(encoding, text, segment_chars)
    ) == encoding.encode_ordinary(text)


@pytest.mark.parametrize("run", [" ", "\n", " \n", "ab", "가", "7", "!"])
def test_encodes_long_runs_without_safe_boundaries(encoding, run):
    text = f"start{run * 70_000}end {run * 70_000}"
    assert bpe.encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_encodes_whitespace_run_exceeding_library_limit(encoding):
    text = f"a{' ' * 1_200_000}b"
    assert encoding.decode(bpe.encode_text(encoding, text).tolist()) == text


def test_round_trip(spark, encoding):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, make_prose("after", 5)]
    actual = collect_sorted_docs(
        bpe.decode(bpe.encode(texts_frame(spark, texts), encoding), encoding)
    )
    for row, text in zip(actual, texts, strict=True):
        assert row.token_ids == encoding.encode_ordinary(text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (text or "").encode(),
        )


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_char_token = encoding.encode_single_token(b"\xea")
    token_id_lists = [[partial_char_token], [], None, [1, None], [-1], [99_999]]
    df = create_local_frame(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in collect_sorted_docs(bpe.decode(df, encoding))]
    assert decoded == [b"\xea", b"", None, None, None, None]


def test_invalid_utf8_becomes_replacement_characters(spark, encoding):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    row = bpe.encode(invalid_utf8_df, encoding, verify=True).first()
    assert encoding.decode(row.token_ids) == "a\ufffdb" and not row.round_trip


def test_digests_and_counts_on_supplied_corpus(spark, shop_dir, documents, encoding):
    digests = collect_sorted_docs(queries.token_round_trip(spark, shop_dir))
    counts = collect_sorted_docs(queries.sentence_token_counts(spark, shop_dir))
    for digest, count, doc in zip(digests, counts, documents, strict=True):
        token_ids = encoding.encode_ordinary(doc["text"])
        assert digest[1:] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc["text"]),
        )
        assert count.n_tokens == sum(count.sentence_tokens) == len(token_ids)


def count_tokens_by_character(encoding, text, part_by_char, n_parts, rule):
    """Count tokens per part, tokens spanning multiple parts and tokens outside all parts.

    ``part_by_char`` maps each character index to its part, or to None.
    """
    char_index_by_byte = [
        index for index, char in enumerate(text) for _ in char.encode()
    ]
    counts = np.zeros(n_parts)
    n_crossing = 0
    n_outside = 0
    start = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_indices = sorted(set(char_index_by_byte[start : start + len(token)]))
        parts = [
            part_by_char[index]
            for index in char_indices
            if part_by_char[index] is not None
        ]
        start += len(token)
        n_crossing += len(set(parts)) > 1
        n_outside += not parts
        if rule != "proportional" and parts:
            part_by_rule = {
                "first": parts[0],
                "last": parts[-1],
                "majority": max(parts, key=parts.count),
            }
            parts = [part_by_rule[rule]]
        for part in parts:
            counts[part] += 1 / len(parts)
    return pytest.approx(list(counts)), n_crossing, n_outside


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
@pytest.mark.parametrize("section_end", [token_counts.SENTENCE_END, "(?s).{1,2}"])
def test_section_token_counts_match_reference(spark, encoding, rule, section_end):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(lang, 50, lang) for lang in ("en", "fr", "ko")),
    ]
    docs_df = texts_frame(spark, texts)
    for row in token_counts.count_section_tokens(
        docs_df, encoding, section_end, rule
    ).collect():
        text = row.text or ""
        ends = sorted(
            {m.end() for m in re.finditer(section_end, text)} | {len(text)} - {0}
        )
        part_by_char = [sum(end <= index for end in ends) for index in range(len(text))]
        expected = count_tokens_by_character(
            encoding, text, part_by_char, len(ends), rule
        )
        assert (row.section_tokens, row.n_crossing, row.n_outside) == expected
        assert row.section_ends == ends and sum(row.section_tokens) == pytest.approx(
            row.n_tokens
        )


@pytest.mark.parametrize("separator", ["", " ", "\n###\n"])
def test_field_token_counts_match_reference(spark, encoding, separator):
    rows = [("Inter", "national news", "été"), (None, "", "alone"), (None, None, None)]
    field_names = ["title", "body", "footer"]
    df = create_local_frame(spark, rows, "title string, body string, footer string")
    for row in token_counts.count_field_tokens(
        df, encoding, field_names, separator
    ).collect():
        non_empty_fields = [(part, text) for part, text in enumerate(row[:3]) if text]
        part_by_char = [
            p
            for part, text in non_empty_fields
            for p in [part] * len(text) + [None] * len(separator)
        ]
        text = separator.join(text for _, text in non_empty_fields)
        actual = (
            [row.field_tokens[name] for name in field_names],
            row.n_crossing,
            row.n_outside,
        )
        assert actual == count_tokens_by_character(
            encoding, text, part_by_char, 3, "majority"
        )


def test_rejects_unknown_allocation_rule(spark, encoding):
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_section_tokens(
            texts_frame(spark, []), encoding, rule="nearest"
        )

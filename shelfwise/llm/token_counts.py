"""Per-section and per-field token counts, encoding each document only once.

Encoding each part separately gives counts that don't add up to what a model sees, because tokens
can cross part boundaries. Instead, the full text is encoded, each token is mapped to its character
span, and the spans are interval-joined to the parts. A token that overlaps several parts is
allocated by one of these rules:

* ``first`` or ``last``: entirely to the first or last part that it overlaps.
* ``majority``: entirely to the part with the largest overlap; ties go to the earlier part.
* ``proportional``: to each part in proportion to the overlap, so counts may be fractional.

A token that overlaps no part, such as a separator between fields, counts as ``n_outside``. Under
every rule the part counts and ``n_outside`` add up to ``n_tokens``. A document's tokens and parts
are in the same row, so the join needs no shuffle.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import encode_text
from shelfwise.llm.per_text import decode_utf8, utf8, with_computed_columns

ALLOCATION_RULES = ("first", "last", "majority", "proportional")
LINE_END = r"\n"
PARAGRAPH_END = r"\n(?:[ \t\r]*\n)+"
SENTENCE_END = r"[.!?]\s+|[。！？\n]\s*"

_TOTALS_SCHEMA = "n_tokens long, n_crossing long, n_outside long"


def _token_spans(text: str, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets, widened to whole characters."""
    ends = np.cumsum(byte_lengths)
    starts = ends - byte_lengths
    if text.isascii():
        return starts, ends
    cumulative_chars = np.cumsum(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    return cumulative_chars[starts] - 1, cumulative_chars[ends - 1]


def _interval_join(
    token_spans: tuple, part_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token index, part index and character count of each overlap, in text order."""
    (starts, ends), (part_starts, part_ends) = token_spans, part_spans.T
    first_token = np.searchsorted(ends, part_starts, "right")
    n_tokens = np.where(
        part_ends > part_starts, np.searchsorted(starts, part_ends) - first_token, 0
    )
    part_idx = np.repeat(np.arange(len(part_spans)), n_tokens)
    token_idx = (
        np.arange(len(part_idx))
        + (first_token + n_tokens - np.cumsum(n_tokens))[part_idx]
    )
    overlap = np.minimum(ends[token_idx], part_ends[part_idx]) - np.maximum(
        starts[token_idx], part_starts[part_idx]
    )
    return token_idx, part_idx, overlap


def _allocate_token_shares(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token allocated to each row of the interval join."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    row_idx = np.arange(len(token_idx))
    order = np.lexsort(
        ({"first": row_idx, "last": -row_idx, "majority": -overlap}[rule], token_idx)
    )
    shares = np.zeros(len(token_idx))
    shares[order[np.diff(token_idx, prepend=-1) > 0]] = 1
    return shares


def _make_token_counter(
    spark: SparkSession, encoding: tiktoken.Encoding, rule: str
) -> Callable:
    """Build a function mapping a text and its sorted, disjoint spans to totals and part counts."""
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    byte_lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        byte_lengths[encoding.encode_single_token(token)] = len(token)
    vocab_broadcast = spark.sparkContext.broadcast((encoding, byte_lengths))

    def count_tokens(text: str, part_spans: np.ndarray) -> tuple:
        tokenizer, lengths = vocab_broadcast.value
        ids = encode_text(tokenizer, text)
        token_idx, part_idx, overlap = _interval_join(
            _token_spans(text, lengths[ids]), part_spans
        )
        n_parts = np.bincount(token_idx, minlength=len(ids))
        shares = np.ones(len(token_idx))
        is_crossing = n_parts[token_idx] > 1
        shares[is_crossing] = _allocate_token_shares(
            token_idx[is_crossing], overlap[is_crossing], rule
        )
        counts = np.bincount(part_idx, shares, len(part_spans)).astype(np.float64)
        return len(ids), int((n_parts > 1).sum()), int((n_parts == 0).sum()), counts

    return count_tokens


def count_section_tokens(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    section_end: str = SENTENCE_END,
    rule: str = "majority",
    text_col: str = "text",
) -> DataFrame:
    """Count tokens per section, ending a section after each match of the regex ``section_end``.

    Adds ``n_tokens``, ``n_crossing`` (tokens spanning several sections), ``n_outside`` (always 0
    here), and the arrays ``section_tokens`` and ``section_ends`` (character offsets). A null or
    empty text has no tokens and no sections.

    Long texts are encoded in segments. Duplicate rows get identical results, empty input gives
    empty output, and existing columns with the same names as the added ones are overwritten.
    """
    count_tokens = _make_token_counter(docs.sparkSession, encoding, rule)
    end_pattern = re.compile(section_end)

    def count_by_section(data: bytes | None) -> tuple:
        text = decode_utf8(data)
        boundaries = np.array(
            sorted({0, len(text), *(m.end() for m in end_pattern.finditer(text))}),
            np.int32,
        )
        return (
            *count_tokens(text, np.column_stack([boundaries[:-1], boundaries[1:]])),
            boundaries[1:],
        )

    output_schema = (
        f"{_TOTALS_SCHEMA}, section_tokens array<double>, section_ends array<int>"
    )
    return with_computed_columns(docs, utf8(text_col), output_schema, count_by_section)


def count_field_tokens(
    df: DataFrame,
    encoding: tiktoken.Encoding,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens of each column in ``fields`` when they are concatenated with ``separator``.

    Adds ``n_tokens``, ``n_crossing``, ``n_outside`` and the map ``field_tokens``. A null or empty
    field has no tokens, and is omitted from the text along with its separator.
    """
    if not fields or len(set(fields)) < len(fields):
        raise ValueError("fields must name one column or more, each once")
    count_tokens = _make_token_counter(df.sparkSession, encoding, rule)

    def count_by_field(values: Sequence[bytes | None]) -> tuple:
        texts = [decode_utf8(value) for value in values]
        lengths = np.array([len(text) for text in texts])
        strides = np.where(lengths > 0, lengths + len(separator), 0)
        starts = np.cumsum(strides) - strides
        field_spans = np.column_stack([starts, starts + lengths])
        *totals, counts = count_tokens(separator.join(filter(None, texts)), field_spans)
        return *totals, list(zip(fields, counts.tolist(), strict=True))

    output_schema = f"{_TOTALS_SCHEMA}, field_tokens map<string, double>"
    return with_computed_columns(
        df, F.array(*map(utf8, fields)), output_schema, count_by_field
    )

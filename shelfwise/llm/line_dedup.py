"""Corpus-wide passage deduplication using content-defined chunking over lines.

1. A rolling hash over adjacent line hashes selects chunk boundaries. A boundary depends only on
   those lines, so a passage is split the same way wherever it appears.
2. These boundaries can miss a passage, so the shortest spans of over 50 words starting and ending
   at each line are chunks too. These windows cover every line of any duplicate of that length.
3. Chunks are grouped by hash, and the first occurrence of each is its source.
4. A shorter passage rarely aligns with chunk boundaries, so each later occurrence is extended in
   both directions while its lines match the source.
5. Candidate lines are removed only if their bytes equal the source's, so hash collisions cannot
   cause data loss.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    DOC_KEY,
    PassthroughRows,
    with_materialized_columns,
    doc_key,
    named,
    project,
)
from shelfwise.llm.per_text import utf8, with_computed_columns
from shelfwise.llm.steps import broadcast_if_small, stored
from shelfwise.operators.skew import lookup_join

_MODULUS = (1 << 61) - 1
_BASE = 0x1F3D5B79A7C4E681
_CHUNKS_SCHEMA = (
    "chunks array<struct<"
    "hash: long, line: int, n_lines: int, before: array<int>, after: array<int>>>"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    The rolling hash covers ``window_lines`` lines and produces a boundary roughly every
    ``spacing_bytes`` bytes. If it produces none, as in a run of identical lines, one is forced
    after ``max_spacing_bytes``. A chunk spans from each boundary to the first one that gives it
    ``min_lines`` non-blank lines and ``min_bytes`` bytes, so a lone heading or closing brace is
    never removed. An unwrapped paragraph satisfies ``min_lines`` if it has more than
    ``paragraph_words`` words. A match is extended while its lines match the source. Chunks are
    grouped by a hash of ``hash_bits`` bits.

    A span that meets the line and byte minimums and has more than ``paragraph_words`` words is a
    long passage. Its duplicates are detected in full, regardless of chunk boundaries.

    With ``sentences``, a space after ``.``, ``!`` or ``?`` also ends a line. This detects the
    complete sentences of a duplicate passage embedded in otherwise different paragraphs.
    """

    window_lines: int = 2
    spacing_bytes: int = 128
    max_spacing_bytes: int = 2_048
    min_lines: int = 2
    min_bytes: int = 64
    paragraph_words: int = 50
    hash_bits: int = 63
    sentences: bool = False

    @property
    def line_break(self) -> str:
        """Regex matching the single-character line separator."""
        return "\n|(?<=[.!?]) " if self.sentences else "\n"

    def cuts(self, hashes: list[int], byte_offsets: list[int]) -> list[int]:
        """Return the line indices of the chunk boundaries, followed by the total line count."""
        boundaries = [0]
        rolling_hash = 0
        width = self.window_lines
        outgoing_factor = pow(_BASE, width, _MODULUS)
        for line, line_hash in enumerate(hashes):
            outgoing_term = (
                hashes[line - width] * outgoing_factor if line >= width else 0
            )
            rolling_hash = (rolling_hash * _BASE + line_hash - outgoing_term) % _MODULUS
            window_bytes = (
                byte_offsets[line + 1] - byte_offsets[max(0, line + 1 - width)]
            )
            force_boundary = (
                byte_offsets[line] - byte_offsets[boundaries[-1]]
                >= self.max_spacing_bytes
            )
            if line and (
                rolling_hash % (width * self.spacing_bytes) < window_bytes
                or force_boundary
            ):
                boundaries.append(line)
        return [*boundaries, len(hashes)]

    def chunks(self, data: bytes) -> Iterator[tuple]:
        """Return the content-defined chunks of a text. See ``_LineHashes.chunks`` for the format."""
        return _LineHashes(data, self).chunks()


class _LineHashes:
    """Line hashes of one text, with prefix sums for measuring spans in words, lines and bytes."""

    def __init__(self, data: bytes, rule: ChunkingConfig):
        lines = re.split(rule.line_break.encode(), data)
        word_counts = [len(line.split(None, rule.paragraph_words)) for line in lines]
        weights = (
            rule.min_lines if n > rule.paragraph_words else n > 0 for n in word_counts
        )
        self.rule = rule
        self.hashes = list(map(xxhash.xxh3_64_intdigest, lines))
        self.words_before = list(accumulate(word_counts, initial=0))
        self.lines_before = list(accumulate(weights, initial=0))
        self.bytes_before = list(
            accumulate((len(line) + 1 for line in lines), initial=0)
        )

    def first_end(self, start: int, min_words: int = 0) -> int:
        """Return the exclusive end of the shortest span from ``start`` that meets the size minimums.

        The result exceeds the line count if no span has enough lines, bytes and words.
        """
        return max(
            bisect_left(
                self.lines_before, self.lines_before[start] + self.rule.min_lines
            ),
            bisect_left(
                self.bytes_before, self.bytes_before[start] + self.rule.min_bytes
            ),
            bisect_left(self.words_before, self.words_before[start] + min_words),
        )

    @cached_property
    def passage_ends(self) -> list[int]:
        """The ``first_end`` of a long passage for each start index, including the end of the text."""
        min_words = self.rule.paragraph_words + 1
        return [
            self.first_end(start, min_words) for start in range(len(self.hashes) + 1)
        ]

    def chunks(self) -> Iterator[tuple]:
        """Yield ``(hash, line, n_lines, before, after)`` for each content-defined chunk.

        ``before`` and ``after`` hold the hashes of the context lines, nearest first. The context
        stops where the match would become a long passage, which ``windows`` detects in full. Among
        chunks starting in the same run of blank lines, only the first and last need to store it.
        """
        rule, ends = self.rule, self.passage_ends
        boundaries = rule.cuts(self.hashes, self.bytes_before)
        hashes64 = np.array(self.hashes, np.uint64)
        hashes32 = hashes64.astype(np.int32).tolist()
        word_offsets = [self.words_before[boundary] for boundary in boundaries]
        for i, start in enumerate(boundaries[:-1]):
            min_end = self.first_end(start)
            if min_end > len(hashes32):
                return
            end = boundaries[bisect_left(boundaries, min_end)]
            digest = xxhash.xxh3_64_intdigest(hashes64[start:end].tobytes()) % (
                1 << rule.hash_bits
            )
            in_blank_run = i > 0 and word_offsets[i - 1] == word_offsets[i + 1]
            low, high = (
                (start, end)
                if in_blank_run
                else (bisect_right(ends, end), ends[start] - 1)
            )
            yield digest, start, end - start, hashes32[low:start][::-1], hashes32[
                end:high
            ]

    def windows(self) -> Iterator[tuple]:
        """Yield the shortest long passages starting and ending at each line, in ``chunks`` format.

        A window that is still a long passage without its first or last line marks only that line.
        Shorter windows cover the rest, which keeps the cost linear even in runs of blank lines.
        """
        prefix_hashes, powers = [0], [1]
        for line_hash in self.hashes:
            prefix_hashes.append((prefix_hashes[-1] * _BASE + line_hash) % _MODULUS)
            powers.append(powers[-1] * _BASE % _MODULUS)

        def hash_span(start: int, end: int) -> int:
            rolling_hash = (
                prefix_hashes[end] - prefix_hashes[start] * powers[end - start]
            ) % _MODULUS
            return rolling_hash % (1 << self.rule.hash_bits)

        for start, (end, next_end) in enumerate(pairwise(self.passage_ends)):
            if end > len(self.hashes):
                return
            yield hash_span(start, end), start, (
                1 if end == next_end else end - start
            ), [], []
            for last in range(end, next_end - 1):
                yield hash_span(start, last + 1), last, 1, [], []


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(
        left_col, right_col, lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _find_candidate_lines(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each ``line`` that matches an earlier one by hash, with the earlier one as ``source``."""

    def compute_chunks(data: bytes) -> tuple[list]:
        line_hashes = _LineHashes(data, chunking)
        return ([*line_hashes.chunks(), *line_hashes.windows()],)

    chunked = with_computed_columns(texts, utf8("text"), _CHUNKS_SCHEMA, compute_chunks)
    chunks = stored(chunked.select(*DOC_KEY, F.inline("chunks")))
    position = F.struct(*DOC_KEY, "line")
    first_occurrence = F.min(F.struct(position.alias("place"), "before", "after"))
    sources = chunks.groupBy("hash").agg(
        first_occurrence.alias("first"), F.max(position).alias("last")
    )
    duplicated_sources = stored(
        sources.filter("first.place != last").drop("last")
    ).hint("merge")
    duplicates = lookup_join(
        chunks, duplicated_sources, ["hash"], [position], "inner"
    ).filter(position != F.col("first.place"))
    offsets = F.sequence(
        -_common_prefix_length("before", "first.before"),
        F.col("n_lines") + _common_prefix_length("after", "first.after") - 1,
    )
    source = F.col("first.place").withField(
        "line", F.col("first.place.line") + F.col("step")
    )
    return (
        duplicates.withColumn("step", F.explode(offsets))
        .groupBy(*DOC_KEY, (F.col("line") + F.col("step")).alias("line"))
        .agg(F.min(source).alias("source"))
    )


def _join_source_lines(
    texts: DataFrame, candidates: DataFrame, line_break: str
) -> DataFrame:
    """Collect each document's candidate line numbers and their source ``content`` as ``suspects``."""
    source_keys = broadcast_if_small(
        stored(candidates.select("source.doc", "source.tag").distinct())
    )
    lines = (
        texts.join(source_keys, DOC_KEY, "left_semi")
        .distinct()
        .select(
            *DOC_KEY, F.posexplode(F.split("text", line_break)).alias("line", "content")
        )
    )
    source_lines = lines.select(
        F.struct(*DOC_KEY, "line").alias("source"), "content"
    ).hint("merge")
    joined = lookup_join(
        candidates, source_lines, ["source"], [*DOC_KEY, "line"], "inner"
    )
    candidate_list = F.collect_list(F.struct("line", "content"))
    return joined.groupBy(DOC_KEY).agg(candidate_list.alias("suspects"))


def _prepend_line_break(line: Column, nth: Column) -> Column:
    """Return the ``nth`` retained line, prefixed with a separator unless it is the first.

    Among the separators since the previous retained line, a newline takes precedence over a space.
    """
    previous = F.coalesce(F.get("staying", nth - 1), line)
    separator = F.array_min(F.slice("breaks", previous + 1, line - previous))
    return F.concat_ws("", separator, F.get("lines", line))


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate chunks within and across documents, keeping the first occurrence.

    Adds ``n_lines``, the original line count, and ``removed_lines``, the sorted zero-based indices
    of the removed lines. Lines are split on ``\\n``, or as configured by ``chunking``, and compared
    without normalisation. Occurrences are ordered by id (nulls last, ties broken by a text hash)
    and then by line number, so the first occurrence of every line is kept. Duplicate rows count as
    one document and do not remove each other's lines. Null text stays null, null and empty texts
    have zero lines, and a text with all its lines removed becomes empty.

    Chunk occurrences are aggregated map-side, and the joins on chunks and source lines are salted.
    No step collects more than one document's lines.

    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    key_cols = doc_key(id_col, text_col)
    texts = project(docs, **key_cols, text=named(text_col).cast("string")).filter(
        "text != ''"
    )
    candidates = _join_source_lines(
        texts, stored(_find_candidate_lines(texts, chunking)), chunking.line_break
    )

    passthrough = PassthroughRows(docs, **key_cols)
    text = F.col(passthrough.slot(text_col)).cast("string")
    df = passthrough.frame.join(candidates.hint("merge"), DOC_KEY, "left")
    df = with_materialized_columns(df, lines=F.split(text, chunking.line_break))
    verified = F.filter("suspects", lambda c: F.get("lines", c["line"]) == c["content"])
    removed = F.coalesce(F.sort_array(verified["line"]), F.array().cast("array<int>"))
    df = with_materialized_columns(df, removed=removed)
    is_changed = F.size("removed") > 0
    retained = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    separators = F.regexp_extract_all(text, F.lit(chunking.line_break), 0)
    df = with_materialized_columns(
        df, staying=F.when(is_changed, retained), breaks=F.when(is_changed, separators)
    )
    deduplicated_text = F.array_join(F.transform("staying", _prepend_line_break), "")
    return passthrough.restore(
        df,
        **{text_col: F.when(is_changed, deduplicated_text).otherwise(text)},
        n_lines=F.when(text != "", F.size("lines")).otherwise(0).cast("long"),
        removed_lines=F.col("removed"),
    )

"""License detection using the Dice coefficient over word bigrams.

A license rarely spans a whole document, so templates are compared with passages. For texts with a
and b bigrams, including duplicates, Dice = 2 * shared / (a + b). To reach a threshold t, a passage
must share at least t / (2 - t) times the template's size, and be at most (2 - t) / t times that
size. These bounds prune most templates for a document, and then most passages for a template.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.license_templates import KINDS, TEMPLATES, Template
from shelfwise.llm.per_text import decode_utf8, utf8, with_computed_columns

_WORD = re.compile(r"[^\W_]+")
_ASCII_SYMBOLS_TO_SPACES = {code: " " for code in range(128) if not chr(code).isalnum()}
# Spellings that vary between copies of a license, mapped to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "https://": "http://",
    "non-commercial": "noncommercial",
}
_EPSILON = 1e-9

Bigram = tuple[str, str]


class Match(NamedTuple):
    """A passage matching a template, with offset and length in words of the normalised text."""

    license: str
    kind: str
    dice: float
    first_word: int
    n_words: int


def normalised_words(text: str) -> list[str]:
    """Tokenize ``text``, normalising case and spelling and dropping punctuation and comment markers."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return (
        text.translate(_ASCII_SYMBOLS_TO_SPACES).split()
        if text.isascii()
        else _WORD.findall(text)
    )


class _Matcher:
    """Template matcher backed by an inverted bigram index and per-template size bounds."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        self.templates = list(templates)
        self.min_dice = min_dice
        self.bigrams = [Counter(pairwise(normalised_words(t.text))) for t in templates]
        ratio = min_dice / (2 - min_dice)
        self.least_shared = [
            math.ceil(counts.total() * ratio - _EPSILON) for counts in self.bigrams
        ]
        self.longest = [
            math.floor(counts.total() / ratio + _EPSILON) for counts in self.bigrams
        ]
        self.holders: dict[Bigram, list[int]] = {}
        for idx, counts in enumerate(self.bigrams):
            for bigram in counts.elements():
                self.holders.setdefault(bigram, []).append(idx)

    def matches(self, text: str) -> list[Match]:
        """Return the best non-overlapping template matches in ``text``, ordered by position."""
        words = normalised_words(text)
        known_bigrams = self.holders.keys() & pairwise(words)
        shared_counts = Counter(
            idx for bigram in known_bigrams for idx in self.holders[bigram]
        )
        candidates = [
            idx for idx, n in shared_counts.items() if n >= self.least_shared[idx]
        ]
        if not candidates:
            return []
        vocab: dict[Bigram, int] = {}
        bigram_ids = np.array(
            [vocab.setdefault(bigram, len(vocab)) for bigram in pairwise(words)]
        )
        all_matches = [
            match
            for idx in candidates
            for match in self._passages(idx, bigram_ids, vocab)
        ]
        # Rank a full license above a notice it contains, and a notice above similarly named ones.
        all_matches.sort(
            key=lambda m: (-(m.n_words - 1) * (2 * m.dice - 1), m.license, m.first_word)
        )
        selected, covered = [], np.zeros(len(words), bool)
        for match in all_matches:
            span = covered[match.first_word : match.first_word + match.n_words]
            if not span.any():
                span[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)

    def _passages(
        self, idx: int, bigram_ids: np.ndarray, vocab: dict
    ) -> Iterator[Match]:
        """Yield the best match for template ``idx`` at each candidate start, if it meets ``min_dice``."""
        template = self.templates[idx]
        counts = self.bigrams[idx]
        max_length = self.longest[idx]
        counts_by_id = np.zeros(len(vocab), int)
        for bigram in counts.keys() & vocab.keys():
            counts_by_id[vocab[bigram]] = counts[bigram]
        hits = np.flatnonzero(counts_by_id[bigram_ids])
        hits_in_window = np.searchsorted(hits, hits + max_length) - np.arange(len(hits))
        for start in hits[hits_in_window >= self.least_shared[idx]].tolist():
            window = bigram_ids[start : start + max_length]
            order = window.argsort(kind="stable")
            positions = np.arange(len(window))
            n_earlier = (positions - window[order].searchsorted(window[order]))[
                order.argsort()
            ]
            dice = (
                2
                * np.cumsum(n_earlier < counts_by_id[window])
                / (positions + 1 + counts.total())
            )
            end = int(dice.argmax())
            if dice[end] >= self.min_dice - _EPSILON:
                yield Match(
                    template.license, template.kind, float(dice[end]), start, end + 2
                )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text and add ``license_matches``, the passages that match a template.

    ``license``, ``license_kind`` and ``license_dice`` describe the most restrictive match, with
    ties broken by highest Dice score and then earliest position. They are null, and the list is
    empty, if nothing matches or the text is null or empty. When matches overlap, the one that
    accounts for more words is kept, with ties broken by identifier. Templates are serialized in
    the task closure, and no shuffle is required.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the output names are overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if any(template.kind not in KINDS for template in templates):
        raise ValueError(f"the kind of a template must be one of {KINDS}")
    matcher = _Matcher(templates, min_dice)

    def scan_text(data: bytes | None) -> tuple:
        matches = matcher.matches(decode_utf8(data))
        if not matches:
            return None, None, None, []
        most_restrictive = max(
            matches, key=lambda match: (KINDS.index(match.kind), match.dice)
        )
        return *most_restrictive[:3], [tuple(match) for match in matches]

    ddl = (
        "license string, license_kind string, license_dice double, license_matches array<struct<"
        "license: string, kind: string, dice: double, first_word: int, n_words: int>>"
    )
    return with_computed_columns(docs, utf8(text_col), ddl, scan_text)

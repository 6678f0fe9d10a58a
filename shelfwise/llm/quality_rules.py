"""Quality rules in built-in functions only: basic measures, and distance from the language.

Prose in one language has a steady mix of character classes and of common words. Menus, shouting,
symbol noise and keyword lists do not. Each document's two histograms are compared with those of
its language by the Jensen-Shannon distance, which runs from 0 (equal) to 1 (nothing in common).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    PassthroughRows,
    with_materialized_columns,
    named,
    project,
    text_or_empty,
)
from shelfwise.llm.steps import stored
from shelfwise.operators.skew import lookup_join

# Apart from these, the histogram has white space, small or caseless letters, and all the rest.
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
}
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# References are broadcast up to this many, at about 1 kB each.
MAX_BROADCAST_REFERENCES = 20_000


@dataclass(frozen=True)
class QualityThresholds:
    """The distances beyond which a document fails, and the lengths below which none is judged.

    A short text is far from any reference by chance alone. So a squared limit is raised by
    ``chance_factor`` times the divergence that a fair sample of that length has on average.
    """

    char_distance: float = 0.25
    word_distance: float = 0.30
    min_chars: int = 80
    min_words: int = 30
    chance_factor: float = 2.0


def _split_words(text: Column) -> Column:
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _with_character_counts(rows: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``n_spaces``, ``n_symbols`` and the histogram ``char_counts``."""
    text = F.col("text")
    # One quick pass removes the bulk of a text. Each class is then removed from what is left.
    rows = with_materialized_columns(
        rows,
        rest_0=F.regexp_replace(text, "[a-z ]+", ""),
        n_chars=F.length(text),
        n_blanks=F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
    )
    for step, characters in enumerate(
        [*CHARACTER_CLASSES.values(), r"\s", r"\p{L}\p{M}"]
    ):
        rest = F.regexp_replace(f"rest_{step}", f"[{characters}]+", "")
        rows = with_materialized_columns(rows, **{f"rest_{step + 1}": rest})
    lengths = [F.length(f"rest_{n}") for n in range(step + 2)]
    *classes, n_breaks, _ = (before - after for before, after in pairwise(lengths))
    n_spaces = F.col("n_blanks") + n_breaks
    n_other = lengths[-1]
    n_small = F.col("n_chars") - n_spaces - sum(classes) - n_other
    return with_materialized_columns(
        rows,
        n_spaces=n_spaces,
        n_symbols=F.length(F.regexp_replace(f"rest_{step + 1}", "[^#*$%&|<>]+", "")),
        char_counts=F.array(n_small, n_spaces, *classes, n_other),
    )


def _with_word_metrics(rows: DataFrame) -> DataFrame:
    """Add the hashed ``words``, ``n_words``, ``n_dup_lines`` and ``n_repeat_words``."""
    words = F.col("words")
    lines = F.col("lines")
    windows = F.col("windows")
    rows = with_materialized_columns(
        with_materialized_columns(rows, spellings=_split_words(F.col("text"))),
        words=F.transform("spellings", lambda word: F.xxhash64(word)),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
    )
    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = F.arrays_zip(
        *(F.slice(words, k + 1, n_windows) for k in range(REPEAT_WINDOW))
    )
    rows = with_materialized_columns(rows, shifted=shifted)
    rows = with_materialized_columns(
        rows, windows=F.transform("shifted", lambda window: F.xxhash64(window))
    )

    # Sorting puts equal windows side by side. Most texts have none, and are spared it.
    placed = F.arrays_zip(
        windows.alias("hash"), F.sequence(F.lit(1), F.size(windows)).alias("at")
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = with_materialized_columns(
        rows, ordered=F.when(has_repeats, F.sort_array(placed))
    )
    repeated = F.filter(
        "ordered",
        lambda window, i: (window["hash"] == F.get("ordered", i - 1)["hash"])
        | (window["hash"] == F.get("ordered", i + 1)["hash"]),
    )
    rows = with_materialized_columns(rows, starts=F.sort_array(repeated["at"]))
    newly_covered = F.transform(
        "starts",
        lambda start, i: F.least(start - F.get("starts", i - 1), F.lit(REPEAT_WINDOW)),
    )
    n_covered = F.aggregate(newly_covered, F.lit(0), lambda a, b: a + b)
    return with_materialized_columns(
        rows,
        n_words=F.size(words),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_repeat_words=F.coalesce(n_covered, F.lit(0)),
    )


def jensen_shannon(counts: Column, total: Column, shares: Column) -> Column:
    """The distance, in base 2, of a histogram from reference shares; null if it is empty."""

    def term(count: Column, share: Column) -> Column:
        own = count / total
        mean = (own + share) / 2
        return (
            sum(
                F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0) for p in (own, share)
            )
            / 2
        )

    divergence = F.aggregate(
        F.zip_with(counts, shares, term), F.lit(0.0), lambda a, b: a + b
    )
    return F.when(
        (total > 0) & shares.isNotNull(), F.sqrt(F.greatest(divergence, F.lit(0.0)))
    )


def language_references(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    n_common_words: int = 24,
    min_documents: int = 10,
) -> DataFrame:
    """One row per language: ``lang``, ``char_shares``, ``common_words`` and ``word_shares``.

    ``docs`` may be trusted texts or the corpus itself; all of them count. A class's share is its
    median over the documents, so that a minority of junk cannot move it. The common words are the
    most frequent ones, with ties in alphabetical order; the last share is that of all other words.
    A language needs ``min_documents`` non-empty texts. The row with a null ``lang`` holds the
    character shares of all documents, for those whose language has no row.
    """
    texts = project(
        docs, lang=named(lang_col).cast("string"), text=text_or_empty(text_col)
    )
    texts = texts.filter("text != ''")
    # Shares in thousandths have few distinct values, which bounds the state of the exact median.
    shares = _with_character_counts(texts).select(
        F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("lang"),
        F.transform(
            "char_counts", lambda n: F.rint(1000.0 * n / F.col("n_chars"))
        ).alias("shares"),
    )
    bins = shares.select("lang", F.posexplode("shares").alias("nth", "share"))
    medians = [
        F.percentile(F.when(F.col("nth") == nth, F.col("share")), 0.5, F.col("count"))
        + 0.5
        for nth in range(len(CHARACTER_CLASSES) + 3)
    ]
    characters = (
        bins.groupBy(bins.columns)
        .count()
        .groupBy("lang")
        .agg(
            F.array(*(median / sum(medians) for median in medians)).alias(
                "char_shares"
            ),
            F.sum(F.when(F.col("nth") == 0, F.col("count"))).alias("n_documents"),
        )
    )

    # The empty word stands for all words of its text. It ranks first, and gives the total.
    labelled = with_materialized_columns(
        texts.filter("lang IS NOT NULL"), words=_split_words(F.col("text"))
    )
    words = labelled.select(
        "lang", F.posexplode(F.array_append("words", "")).alias("at", "word")
    )
    weight = F.when(F.col("word") == "", F.col("at")).otherwise(1)
    frequencies = words.groupBy("lang", "word").agg(F.sum(weight).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    ranked = frequencies.withColumn("rank", rank).filter(
        F.col("rank") <= 1 + n_common_words
    )
    top = F.sort_array(F.collect_list(F.struct("rank", "word", "n")))
    common = ranked.groupBy("lang").agg(
        F.slice(top, 2, n_common_words).alias("top"), F.max("n").alias("total")
    )
    counts = F.array_append(
        "top.n", F.aggregate("top.n", "total", lambda left, n: left - n)
    )
    vocabulary = common.filter("total > 0").select(
        "lang",
        F.col("top.word").alias("common_words"),
        F.transform(counts, lambda n: n / F.col("total")).alias("word_shares"),
    )
    known = characters.filter(F.col("n_documents") >= min_documents).drop("n_documents")
    return stored(known.join(vocabulary, "lang", "left"))


def _with_references(rows: DataFrame, references: DataFrame) -> tuple[DataFrame, int]:
    """Add each row's reference, with hashed ``common`` words; also give the most there are."""
    n_references, n_common, pooled = references.agg(
        F.count("*"),
        F.max(F.array_size("common_words")),
        F.max(F.when(F.col("lang").isNull(), F.col("char_shares"))),
    ).first()
    hashed = references.withColumn(
        "common", F.transform("common_words", lambda w: F.xxhash64(w))
    )
    if n_references <= MAX_BROADCAST_REFERENCES:
        joined = rows.join(F.broadcast(hashed), "lang", "left")
    else:
        joined = lookup_join(rows, hashed.hint("merge"), ["lang"], ["text"])
    fallback = F.lit(pooled).cast("array<double>")
    return (
        joined.withColumn("char_shares", F.coalesce("char_shares", fallback)),
        n_common or 0,
    )


def _count_occurrences(word: Column) -> Column:
    """How often a hashed word occurs, from where it is first met in the two sorted arrays."""
    before = F.array_position("rising", word)
    after = F.array_position("falling", word)
    return (
        F.when(before > 0, F.col("n_words") + 2 - before - after)
        .otherwise(0)
        .cast("int")
    )


def _exceeds_distance_limit(
    distance: str, limit: float, total: str, shares: str, chance_factor: float
) -> Column:
    by_chance = F.try_divide(F.size(shares) - 1, 8 * math.log(2) * F.col(total))
    return F.col(distance) ** 2 > limit**2 + chance_factor * by_chance


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Measure and judge each whole text against the result of ``language_references``.

    Words are runs of anything but ASCII white space. The columns added are:

    * ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, those of ``#*$%&|<>``.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words in five-word windows that occur twice or more, by 64-bit hash.
    * ``base_failed``: under ten words, or over 20% of them repeated.
    * ``char_distance`` and ``word_distance``, which are null without text or reference.
    * ``kept``, and otherwise ``reason``: ``short``, ``repetitive``, ``characters`` or ``words``.

    A null text counts as empty and is too short. A text whose language is null or has no reference
    is judged on its characters alone. A distance equal to its limit passes. No text is shuffled.

    Repeated rows get equal results, an empty table gives an empty one, and given columns with the
    added names are replaced.
    """
    carried = PassthroughRows(
        docs, text=text_or_empty(text_col), lang=named(lang_col).cast("string")
    )
    rows, n_common = _with_references(carried.frame, references)
    rows = _with_word_metrics(_with_character_counts(rows))

    n_words = F.col("n_words")
    rows = with_materialized_columns(rows, rising=F.sort_array("words"))
    rows = with_materialized_columns(rows, falling=F.reverse("rising"))
    found = F.array(
        *(_count_occurrences(F.get("common", i)) for i in range(n_common)), F.lit(0)
    )
    char_distance = jensen_shannon(
        F.col("char_counts"), F.col("n_chars"), F.col("char_shares")
    )
    # Beside a lambda, the scans are generated as small methods. Fused, they are too long to JIT.
    rows = rows.withColumns({"found": found, "char_distance": char_distance})
    n_rarer = F.aggregate("found", n_words, lambda left, found: left - found)
    word_counts = F.array_append(F.slice("found", 1, F.array_size("common")), n_rarer)
    word_distance = jensen_shannon(word_counts, n_words, F.col("word_shares"))
    rows = with_materialized_columns(rows, word_distance=word_distance)

    short = n_words < MIN_WORDS
    repetitive = 100.0 * F.col("n_repeat_words") > float(MAX_REPEAT_PERCENT) * n_words
    odd_characters = (F.col("n_chars") >= limits.min_chars) & _exceeds_distance_limit(
        "char_distance",
        limits.char_distance,
        "n_chars",
        "char_shares",
        limits.chance_factor,
    )
    odd_words = (n_words >= limits.min_words) & _exceeds_distance_limit(
        "word_distance",
        limits.word_distance,
        "n_words",
        "word_shares",
        limits.chance_factor,
    )
    reason = (
        F.when(short, "short")
        .when(repetitive, "repetitive")
        .when(odd_characters, "characters")
        .when(odd_words, "words")
    )
    return carried.restore(
        rows,
        n_words=n_words.cast("long"),
        word_chars=(F.col("n_chars") - F.col("n_spaces")).cast("long"),
        n_symbols=F.col("n_symbols").cast("long"),
        n_dup_lines=F.col("n_dup_lines").cast("long"),
        n_repeat_words=F.col("n_repeat_words").cast("long"),
        base_failed=short | repetitive,
        kept=reason.isNull(),
        reason=reason,
        char_distance=F.col("char_distance"),
        word_distance=F.col("word_distance"),
    )

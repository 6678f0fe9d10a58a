"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams. An SVM for two closely related
languages is trained only on their texts, so it wastes no weight on the features they share.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import PassthroughRows, named, project
from shelfwise.llm.linear import SparseRow, fit_platt_scale, fit_svm, sigmoid
from shelfwise.llm.per_text import decode_utf8, utf8, with_computed_columns
from shelfwise.llm.sampling import label_counts, sample_per_label
from shelfwise.session import shuffle_partition_count, create_local_frame

UNDETERMINED = "und"
# ISO 639 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

TEXTS_PER_LANGUAGE = 1_000
FEATURE_BITS = 14
N_FEATURES = 1 << FEATURE_BITS
# At 64 kB per SVM, this caps the model size at 128 MB.
MAX_PAIRWISE_SVMS = 2_000
# Each training text is augmented with excerpts of these word counts so the model handles short texts.
EXCERPT_WORDS = (1, 2, 4, 12)
_BLOCK_BYTES = 1 << 20
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_REPEATED_SPACES = re.compile(b"  +")


def _normalize_text(text: str) -> bytes:
    """Return the lowercased words of ``text`` as bytes, separated and padded by single spaces."""
    return _REPEATED_SPACES.sub(
        b" ", f" {text.lower()} ".encode().translate(_TO_SPACES)
    )


def _extract_features(normalized_text: bytes) -> np.ndarray:
    """Return a unit vector of the square-root relative frequencies of hashed 2- to 4-byte n-grams."""
    counts = np.zeros(N_FEATURES, np.float32)
    fourgrams = np.ndarray(
        len(normalized_text), "<u4", normalized_text + b"   ", strides=1
    )
    masks = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
    for start in range(0, len(fourgrams), _BLOCK_BYTES):
        ngrams = fourgrams[start : start + _BLOCK_BYTES].copy() & masks
        hashes = (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
        counts += np.bincount(hashes.ravel(), minlength=N_FEATURES).astype(np.float32)
    return np.sqrt(counts / (len(masks) * len(fourgrams)))


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes in ``entrants``, calibrated to the first class's log odds."""

    entrants: tuple[str, ...]
    machines: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Predict the class and its probability by pairwise coupling. Ties go to the first class."""
        odds_against = [0.0] * len(self.entrants)
        pairs = combinations(range(len(self.entrants)), 2)
        for (first, second), margin in zip(pairs, (self.machines @ features).tolist()):
            prob = min(max(sigmoid(margin), 1e-12), 1 - 1e-12)
            odds_against[first] += (1 - prob) / prob
            odds_against[second] += prob / (1 - prob)
        min_odds = min(odds_against)
        return self.entrants[odds_against.index(min_odds)], 1 / (1 + min_odds)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str]:
        """Return the predicted language of ``text``, its probability and its family."""
        if not self.within or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, UNDETERMINED
        features = _extract_features(_normalize_text(text))
        family, family_prob = self.between.winner(features)
        language, language_prob = self.within[family].winner(features)
        return language, family_prob * language_prob, family


def _generate_examples(data: bytes) -> Iterator[SparseRow]:
    """Yield sparse features for a training text and its excerpts, bounded in size for any text."""
    full_text = _normalize_text(decode_utf8(data))
    words = full_text.split()
    rng = random.Random(full_text)
    spans = [(rng.randrange(max(1, len(words) - n + 1)), n) for n in EXCERPT_WORDS]
    for text in [full_text, *(b" %b " % b" ".join(words[i : i + n]) for i, n in spans)]:
        features = _extract_features(text)
        indices = np.flatnonzero(features > 0)
        yield indices.astype(np.int16), features[indices]


def _fit_calibrated_svm(texts: pa.Table, cost: float) -> pa.Table:
    """Fit an SVM on 80% of the texts and Platt-scale it to log odds on the held-out 20%."""
    texts = texts.sort_by([("label", "ascending"), ("place", "ascending")])
    examples = texts["examples"].combine_chunks().flatten()
    rows = list(
        zip(*(field.to_numpy(zero_copy_only=False) for field in examples.flatten()))
    )
    targets, sample_rank = (
        np.repeat(texts[c], 1 + len(EXCERPT_WORDS)) for c in ("first", "place")
    )
    train_idx, calibration_idx = np.flatnonzero(sample_rank % 5 != 0), np.flatnonzero(
        sample_rank % 5 == 0
    )
    weights = fit_svm(
        [rows[i] for i in train_idx], targets[train_idx], N_FEATURES, cost
    )
    calibration_idx = (
        calibration_idx if len(set(targets[calibration_idx])) == 2 else train_idx
    )
    margins = np.array([weights[rows[i][0]] @ rows[i][1] for i in calibration_idx])
    calibrated_weights = (
        fit_platt_scale(margins, targets[calibration_idx]) * weights
    ).astype(np.float32)
    return pa.table(
        {"pair": texts["pair"][:1], "machine": [calibrated_weights.tobytes()]}
    )


def _fit_pairwise_svms(
    sample: DataFrame, pairs: Sequence[tuple], cost: float
) -> list[np.ndarray]:
    """Fit one SVM per pair of label sets in parallel, and return their weights in pair order."""
    if not pairs:
        return []
    spark = sample.sparkSession
    assignments = [
        (pair_id, label, label_set is pair[0])
        for pair_id, pair in enumerate(pairs)
        for label_set in pair
        for label in label_set
    ]
    featurized = with_computed_columns(
        sample.repartition(shuffle_partition_count(spark), "label", "place"),
        F.col("text"),
        "examples array<struct<indices: array<short>, values: array<float>>>",
        lambda data: (list(_generate_examples(data)),),
    )
    pair_labels = create_local_frame(
        spark, assignments, "pair int, label string, first boolean"
    )
    fitted_svms = (
        featurized.drop("text")
        .join(F.broadcast(pair_labels), "label")
        .repartition(shuffle_partition_count(spark), "pair")
        .groupBy("pair")
        .applyInArrow(
            lambda texts: _fit_calibrated_svm(texts, cost), "pair int, machine binary"
        )
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(fitted_svms.collect())
    ]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    cost: float = 2.0,
) -> LanguageModel:
    """Train a model on at most ``texts_per_language`` texts for each language in ``lang_col``.

    Rows with no label or no letters are ignored, and duplicate texts count once. Sampling is based
    on a hash of the text, so the model doesn't depend on ids or row order.
    """
    labelled = project(docs, label=named(lang_col).cast("string"), text=utf8(text_col))
    labelled = labelled.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    counts = label_counts(labelled, "text")
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(counts):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(pairs) > MAX_PAIRWISE_SVMS:
        raise ValueError(
            f"{len(pairs)} machines are too many; put more languages into families"
        )
    sample = sample_per_label(labelled, counts, "text", texts_per_language)
    svms = iter(_fit_pairwise_svms(sample, pairs, cost))

    def build_classifier(class_map: Mapping) -> OneVsOneClassifier:
        weights = [next(svms) for _ in combinations(class_map, 2)]
        return OneVsOneClassifier(
            tuple(class_map), np.array(weights, np.float32).reshape(-1, N_FEATURES)
        )

    family_classifier, *language_classifiers = map(build_classifier, class_maps)
    return LanguageModel(
        family_classifier,
        dict(zip(languages_by_family, language_classifiers, strict=True)),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score`` and ``lang_family``, using the full text.

    A text that is null or has no letters gets ``und`` and a score of 0, as do all texts if the
    model has no languages. Ties go to the family and language whose code sorts first. Long texts
    are processed in blocks. No shuffle is required.

    Duplicate rows get identical results, empty input gives empty output, and input columns named
    like the added ones are overwritten.
    """
    output_schema = "lang_pred string, lang_score double, lang_family string"
    return with_computed_columns(
        docs,
        utf8(text_col),
        output_schema,
        lambda data: model.predict(decode_utf8(data)),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose prediction scores at least ``min_score`` and is in ``languages``, if given.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.within:
        return docs.filter(named(text_col).rlike(r"\p{L}"))
    passthrough = PassthroughRows(docs, text=named(text_col))
    is_allowed = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(list(languages))
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= min_score
    )
    return passthrough.restore(
        identify_languages(passthrough.frame, model).filter(is_confident & is_allowed)
    )

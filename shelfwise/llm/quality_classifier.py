"""A quality classifier that compares a text's compressed size under two zstandard dictionaries.

One dictionary is trained on texts labelled good and the other on texts labelled bad. A text's
advantage is the number of bytes the good dictionary saves over the bad one, per byte of text.
Isotonic regression, fitted on held-out labelled texts, calibrates the advantage to a probability.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import named, project
from shelfwise.llm.linear import fit_isotonic
from shelfwise.llm.per_text import utf8, with_computed_columns
from shelfwise.llm.sampling import label_counts, sample_per_label
from shelfwise.llm.steps import stored

BAD, GOOD = 0, 1
LEVEL = 3
# Compress blocks independently, or a long text's own history would outweigh the dictionary.
BLOCK_BYTES = 512
TEXTS_PER_LABEL = 4_000
BLOCKS_PER_TEXT = 8


@dataclass(frozen=True)
class CompressionClassifier:
    """The (bad, good) dictionaries and the calibration curve from advantage to P(good)."""

    dictionaries: tuple[bytes, bytes]
    advantages: Sequence[float] = (0.0,)
    chances: Sequence[float] = (0.5,)

    def scorer(self) -> Callable[[bytes | None], tuple[float, float]]:
        """Return a function that computes a text's advantage and quality score."""
        compressors = []

        def score(data: bytes | None) -> tuple[float, float]:
            # Compressors are not serializable, so each task creates its own lazily.
            if not compressors:
                compressors.extend(map(_build_compressor, self.dictionaries))
            blocks = _split_blocks(data or b"")
            bad_size, good_size = (
                sum(len(c.compress(block)) for block in blocks) for c in compressors
            )
            advantage = (bad_size - good_size) / len(data) if data else 0.0
            return advantage, float(np.interp(advantage, self.advantages, self.chances))

        return score


def _split_blocks(data: bytes) -> list[bytes]:
    return [
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )


def _sample_training_blocks(n_blocks: int, data: bytes) -> tuple[list[bytes]]:
    blocks = _split_blocks(data)
    return (blocks[:: -(-len(blocks) // n_blocks)],)


def _train_dictionary(texts: pa.Table, dictionary_bytes: int) -> pa.Table:
    blocks = texts.sort_by("place")["blocks"].combine_chunks().flatten().to_pylist()
    try:
        zstd_dict = zstandard.train_dictionary(
            dictionary_bytes, blocks, k=32, d=6, level=LEVEL
        )
        dictionary = zstd_dict.as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to a raw content dictionary.
        dictionary = b"".join(blocks)[:dictionary_bytes]
    return pa.table({"label": texts["label"][:1], "dictionary": [dictionary]})


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_label: int = TEXTS_PER_LABEL,
    dictionary_bytes: int = 1 << 15,
    blocks_per_text: int = BLOCKS_PER_TEXT,
) -> CompressionClassifier:
    """Fit a classifier on at most ``texts_per_label`` documents per label: 1 (good) or 0 (bad).

    Two thirds of the sample train the dictionaries. The rest is held out for calibration and
    reweighted to match the overall label distribution. Null ids, other labels and empty texts are
    ignored. Duplicate labels count once, a document with both labels counts for both classes, and
    the minimum text is used when several share an id. With no labels, every score is 0.5.

    Each text contributes at most ``blocks_per_text`` evenly spaced blocks to a dictionary, which
    bounds training memory and stops one long text from dominating. Calibration uses full texts.
    """
    if min(texts_per_label, blocks_per_text) < 1:
        raise ValueError("texts_per_label and blocks_per_text must be positive")
    doc_labels = project(
        labels, doc=named(id_col), label=named(label_col).try_cast("int")
    )
    doc_labels = doc_labels.filter(
        F.col("doc").isNotNull() & F.col("label").isin(BAD, GOOD)
    )
    counts = label_counts(doc_labels, "doc")
    texts = project(docs, doc=named(id_col), text=utf8(text_col)).filter(
        "length(text) > 0"
    )
    sample = stored(
        texts.join(
            F.broadcast(sample_per_label(doc_labels, counts, "doc", texts_per_label)),
            "doc",
        )
        .groupBy("label", "place")
        .agg(F.min("text").alias("text"))
    )
    is_holdout = F.col("place") % 3 == 0
    sample_blocks = partial(_sample_training_blocks, blocks_per_text)
    blocks = with_computed_columns(
        sample.filter(~is_holdout), F.col("text"), "blocks array<binary>", sample_blocks
    )
    dictionaries_df = (
        blocks.drop("text")
        .groupBy("label")
        .applyInArrow(
            lambda group: _train_dictionary(group, dictionary_bytes),
            "label int, dictionary binary",
        )
    )
    dictionaries = {
        label: bytes(dictionary) for label, dictionary in dictionaries_df.collect()
    }
    model = CompressionClassifier(
        (dictionaries.get(BAD, b""), dictionaries.get(GOOD, b""))
    )

    def collect_advantages(df: DataFrame) -> np.ndarray:
        scored_rows = score_quality(df, model).select("label", "advantage").collect()
        return np.array(sorted(scored_rows), float).reshape(-1, 2).T

    label, advantage = collect_advantages(sample.filter(is_holdout))
    if set(label) != set(dictionaries):
        label, advantage = collect_advantages(sample)
    weights = np.array([counts[value] / np.sum(label == value) for value in label])
    advantages, probabilities = fit_isotonic(advantage, label == GOOD, weights)
    return replace(model, advantages=advantages, chances=probabilities)


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``advantage`` and ``quality_score``, the probability that the full text is good.

    A null or empty text has an advantage of 0, like any text that both dictionaries compress
    equally well. No shuffle is required.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the output names are overwritten.
    """
    ddl = "advantage double, quality_score double"
    return with_computed_columns(docs, utf8(text_col), ddl, model.scorer())

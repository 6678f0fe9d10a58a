"""Word shingle sets and their prefixes under several global orderings, for prefix filtering.

Two sets with a Jaccard similarity of t share an element among the first n - ceil(t * n) + 1 of
each, under any ordering common to all sets. Prefixes prune best when rare shingles come first, so
every shingle in the corpus is counted. Overestimating a count affects only the ordering.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.hash_counts import CountLookup, apply_with_counts
from shelfwise.session import shuffle_partition_count

# A task holds one block of text, or one bucket with about as many shingles, at a time.
BLOCK_BYTES = 8 << 20
PARITY_BITS = 512

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_SETS_SCHEMA = (
    "digest binary, n_shingles long, n_unique long, prefix array<long>, "
    "other_prefixes array<array<int>>, parities array<long>, text binary"
)


def text_digest(text: Column) -> Column:
    """Return the 128-bit digest used to identify exact duplicate texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size, and the number of orderings in which prefixes must overlap."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_orders: int = 3

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and self.n_orders > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], and the counts must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes; a short text is one shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _iter_words(text)), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = _mix_hashes(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _iter_words(text: bytes) -> Iterator[bytes]:
    """Yield the lowercased words of ``text``, splitting one megabyte at a time."""
    carryover = []
    for start in range(0, len(text), 1 << 20):
        chunk = text[start : start + (1 << 20)].lower()
        words = b"".join([*carryover, chunk]).split()
        carryover = [] if chunk[-1:].isspace() else [words.pop()]
        yield from words
    yield from carryover


def _build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    bin_counts = np.bincount(
        (shingles % PARITY_BITS).view(np.int64), minlength=PARITY_BITS
    )
    return np.packbits(bin_counts % 2).view(np.int64)


def _distinct_texts(block: pa.Table) -> list[bytes]:
    return sorted(set(block["text"].to_pylist()))


def _block_shingles(similarity: SimilarityConfig, block: pa.Table) -> np.ndarray:
    """Return each shingle in the block once per distinct text that contains it."""
    return np.concatenate(
        [similarity.shingles(text) for text in _distinct_texts(block)]
    )


def _random_prefixes(
    shared_shingles: np.ndarray, prefix_length: int, n_orders: int
) -> Iterator[np.ndarray]:
    sort_keys = shared_shingles
    for _ in range(n_orders):
        sort_keys = _mix_hashes(sort_keys)
        yield shared_shingles[np.argsort(sort_keys)[:prefix_length]].astype(np.int32)


def _build_block_prefix_sets(
    similarity: SimilarityConfig,
    schema: pa.Schema,
    block: pa.Table,
    counts_of: CountLookup,
) -> pa.Table:
    """Build one ``build_prefix_sets`` output row per distinct text in the block."""
    threshold, rows = similarity.ratio, []
    for text in _distinct_texts(block):
        shingles = similarity.shingles(text)
        counts = counts_of(shingles)
        shared_shingles = shingles[counts > 1]
        counts = counts[counts > 1]
        base_fields = (
            hashlib.sha256(text).digest()[:16],
            len(shingles),
            len(shingles) - len(shared_shingles),
        )
        prefix_length = len(shared_shingles) - math.ceil(threshold * len(shingles)) + 1
        if len(shared_shingles) and prefix_length > 0:
            prefix = shared_shingles[
                np.argsort(counts, kind="stable")[:prefix_length]
            ].view(np.int64)
            other_prefixes = list(
                _random_prefixes(
                    shared_shingles, prefix_length, similarity.n_orders - 1
                )
            )
            rows.append(
                (
                    *base_fields,
                    prefix,
                    other_prefixes,
                    _build_parity_bitmap(shingles),
                    text,
                )
            )
        else:
            rows.append((*base_fields, None, None, None, None))
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def build_prefix_sets(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Build one row per distinct binary ``text``; ``n_bytes`` is their approximate total size.

    Each row has ``digest`` (see ``text_digest``), ``n_shingles`` and ``n_unique``, the number of
    shingles found in no other text. Unique shingles come first in every ordering and are omitted.
    ``prefix`` holds the rest of the prefix by ascending frequency, and ``other_prefixes`` the same
    under independent random orderings. ``parities`` sets a bit for each hash bin with an odd number
    of shingles, so the Hamming distance is a lower bound on the size of two sets' symmetric
    difference. These three columns and ``text`` are null if unique shingles fill the prefix, since
    the text then cannot be similar to any other.
    """
    n_blocks = max(
        shuffle_partition_count(texts.sparkSession), math.ceil(n_bytes / BLOCK_BYTES)
    )
    block_id = F.pmod(F.xxhash64("text"), F.lit(n_blocks)).cast("int")
    return apply_with_counts(
        texts.select(block_id.alias("block"), "text"),
        n_blocks,
        partial(_block_shingles, similarity),
        partial(
            _build_block_prefix_sets,
            similarity,
            to_arrow_schema(StructType.fromDDL(_PREFIX_SETS_SCHEMA)),
        ),
        _PREFIX_SETS_SCHEMA,
    )

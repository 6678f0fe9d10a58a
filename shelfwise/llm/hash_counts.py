"""Distributed hash counting that gives each block of a corpus the global counts of its hashes.

Each block serializes its distinct hashes and partitions them into buckets by their leading bits.
Each bucket returns the totals of the hashes that occur more than once. This limits skew: however
frequent a hash is, its bucket receives at most one entry for it per block.

Hashes are truncated to a key made of the bucket bits and the next 32 bits. Rare key collisions can
overestimate a count, but counts are never underestimated.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shelfwise.session import shuffle_partition_count

# The task count is capped at the larger of this value and the shuffle partition count.
# Beyond the cap, a task processes several groups sequentially.
MAX_TASKS = 1 << 17

_MESSAGE_SCHEMA = "sender int, receiver int, keys binary, counts binary"
_MESSAGE_ARROW_TYPE = pa.struct(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Tally:
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def part(self, indices: slice | np.ndarray) -> "_Tally":
        return _Tally(self.keys[indices], self.counts[indices])

    def repeated(self) -> "_Tally":
        return self.part(self.counts > 1)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key, defaulting to 1 for missing keys."""
        if not len(self.keys):
            return np.ones(len(keys), np.uint64)
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.counts[indices], 1)


def _serialize_messages(messages: Iterable[tuple[int, int, _Tally]]) -> pa.Table:
    """Serialize each non-empty (block, bucket, tally) to a row, dropping the keys' bucket bits."""
    rows = [
        (
            sender,
            receiver,
            tally.keys.astype("<u4").tobytes(),
            tally.counts.astype(np.min_scalar_type(tally.counts.max())).tobytes(),
        )
        for sender, receiver, tally in messages
        if len(tally.keys)
    ]
    return pa.Table.from_struct_array(pa.array(rows, _MESSAGE_ARROW_TYPE))


def _deserialize_messages(rows: pa.Table) -> Iterator[tuple[int, int, _Tally]]:
    for sender, receiver, keys, counts in zip(*rows.to_pydict().values(), strict=True):
        full_keys = np.frombuffer(keys, "<u4") | np.uint64(receiver << 32)
        count_dtype = f"u{len(counts) // len(full_keys)}"
        yield sender, receiver, _Tally(full_keys, np.frombuffer(counts, count_dtype))


def _partition_by_bucket(block_id: int, tally: _Tally) -> pa.Table:
    """Partition a block's tally into one message row per non-empty bucket."""
    buckets = (tally.keys >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    spans = map(slice, starts, [*starts[1:], None])
    return _serialize_messages(
        (block_id, int(buckets[span.start]), tally.part(span)) for span in spans
    )


def _merge_counts(rows: pa.Table) -> _Tally:
    """Merge the serialized tallies in ``rows``, summing the counts by key."""
    tallies = [tally for *_, tally in _deserialize_messages(rows)]
    keys = np.concatenate([np.zeros(0, np.uint64), *(tally.keys for tally in tallies)])
    counts = np.concatenate(
        [np.zeros(0, np.uint8), *(tally.counts for tally in tallies)]
    )
    merged = _Tally(keys, counts).part(keys.argsort())
    is_first = np.ones(len(keys), bool)
    is_first[1:] = merged.keys[1:] != merged.keys[:-1]
    sums = np.add.reduceat(merged.counts, np.flatnonzero(is_first), dtype=np.uint64)
    return _Tally(merged.keys[is_first], sums)


def _get_duplicate_counts(rows: pa.Table) -> pa.Table:
    """Replace the counts in a bucket's ``rows`` with global totals, keeping only totals above 1."""
    totals = _merge_counts(rows).repeated()
    return _serialize_messages(
        (
            sender,
            receiver,
            _Tally(request.keys, totals.counts_of(request.keys)).repeated(),
        )
        for sender, receiver, request in _deserialize_messages(rows)
    )


def _repartition_and_group(
    rows: DataFrame, group_col: str, n_groups: int
) -> GroupedData:
    n_tasks = min(n_groups, max(MAX_TASKS, shuffle_partition_count(rows.sparkSession)))
    return rows.repartitionById(n_tasks, group_col).groupBy(group_col)


def apply_with_counts(
    rows: DataFrame,
    n_blocks: int,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    transform_block: Callable[[pa.Table, CountLookup], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Count hashes across all blocks, then apply ``transform_block`` to each block.

    ``rows`` must have a ``block`` number below ``n_blocks``. ``extract_hashes`` returns a block's
    unsigned 64-bit hashes, one per occurrence to be counted. ``transform_block`` receives the block
    and a function that looks up the corpus-wide counts of that block's hashes. It must return a
    table that matches the DDL string ``output_schema``.
    """
    bucket_bits = (n_blocks - 1).bit_length()
    unused_bits = 32 - bucket_bits

    def count_block_hashes(block: pa.Table) -> pa.Table:
        tally = _Tally(
            *np.unique(extract_hashes(block) >> unused_bits, return_counts=True)
        )
        return _partition_by_bucket(block["block"][0].as_py(), tally)

    def apply_transform(block: pa.Table, responses: pa.Table) -> pa.Table:
        totals = _merge_counts(responses)
        return transform_block(
            block, lambda hashes: totals.counts_of(hashes >> unused_bits)
        )

    # Both consumers of the blocks reuse the same shuffle.
    blocks = _repartition_and_group(rows, "block", n_blocks)
    buckets = _repartition_and_group(
        blocks.applyInArrow(count_block_hashes, _MESSAGE_SCHEMA),
        "receiver",
        1 << bucket_bits,
    )
    responses = buckets.applyInArrow(_get_duplicate_counts, _MESSAGE_SCHEMA)
    return blocks.cogroup(
        _repartition_and_group(responses, "sender", n_blocks)
    ).applyInArrow(apply_transform, output_schema)

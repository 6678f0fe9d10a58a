"""Training data cached as a DataFrame of NumPy blocks, for iterative models.

All models are fitted the same way: each task reduces its blocks to an array of partial sums whose
size depends only on the model, Spark aggregates these arrays, and the model is updated. All random
starts, classes or trees share a single pass. A lost block is recomputed from its lineage.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from shelfwise.session import checkpoint_frame, core_count

# Blocks are sized to fit in a core's CPU cache. The number of blocks per task is bounded.
BLOCK_ROWS = 30_000
MIN_TASK_ROWS = 5_000
MAX_TASK_ROWS = 1_000_000
# Maximum number of tasks whose partial sums are merged by one task or collected by one action.
FAN_IN = 32

_SCHEMA = (
    StructType()
    .add("part", LongType())
    .add("task", LongType())
    .add("content", BinaryType())
)

Block = Any
Sums = np.ndarray | list[np.ndarray]
Batches = Iterator[pa.RecordBatch]


def _serialize(content: Any, part: int = 0) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    return pa.record_batch(
        {"part": [part], "task": [partition_id], "content": [pickle.dumps(content)]}
    )


def _deserialize(batches: Batches) -> Iterator[tuple[int, Any]]:
    for batch in batches:
        for part, content in zip(
            batch["part"].to_pylist(), batch["content"], strict=True
        ):
            yield part, pickle.loads(content.as_buffer())


def _add(left: Sums, right: Sums) -> Sums:
    if isinstance(left, list):
        return list(map(_add, left, right))
    return np.add(left, right, dtype=float)


def _sum_by_part(partial_sums: Iterable[tuple[int, Sums]]) -> dict[int, Sums]:
    sums = {}
    for part, partial_sum in partial_sums:
        sums[part] = _add(sums[part], partial_sum) if part in sums else partial_sum
    return sums


def _plan_partitions(n_rows: int, n_parts: int, n_cores: int) -> tuple[int, int]:
    """Return the number of partitions and the number of replicas of each partition.

    Data too small to use all cores is replicated, and each replica handles a subset of the parts.
    """
    n_replicas = max(1, min(n_parts, n_cores * BLOCK_ROWS // max(n_rows, BLOCK_ROWS)))
    n_partitions = max(1, min(n_cores // n_replicas, n_rows // MIN_TASK_ROWS))
    return max(n_partitions, math.ceil(n_rows / MAX_TASK_ROWS)), n_replicas


def _pack_blocks(to_block: Callable[[pa.Table], Block], batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield _serialize(to_block(pa.Table.from_batches(buffer)))
            buffer = []
    if buffer:
        yield _serialize(to_block(pa.Table.from_batches(buffer)))


def _merge(finish: Callable[[Sums], Any], batches: Batches) -> Batches:
    return (
        _serialize(finish(total), part)
        for part, total in _sum_by_part(_deserialize(batches)).items()
    )


class CachedBlocks:
    """Cached blocks of rows. Use as a context manager to unpersist them on exit.

    Models whose aggregates are too large to collect to the driver split them into ``n_parts``.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        to_block: Callable[[pa.Table], Block],
        n_parts: int = 1,
    ):
        self._cores = core_count(df.sparkSession)
        self._n_parts = n_parts
        self._n_shares, self._n_copies = _plan_partitions(n_rows, n_parts, self._cores)
        blocks_df = df.repartition(self._n_shares).mapInArrow(
            partial(_pack_blocks, to_block), _SCHEMA
        )
        if self._n_copies > 1:
            replica_id = F.expr(f"explode(sequence(0L, {self._n_copies - 1}))")
            blocks_df = self._regroup(
                blocks_df.withColumn("part", replica_id), self._n_copies, self._n_shares
            )
        self._frame = blocks_df.persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._frame.unpersist()

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace each block with ``transform(block)`` and checkpoint to truncate the lineage."""

        def transform_partition(batches: Batches) -> Batches:
            return (
                _serialize(transform(block), part)
                for part, block in _deserialize(batches)
            )

        previous_df = self._frame
        self._frame = checkpoint_frame(
            previous_df.mapInArrow(transform_partition, _SCHEMA)
        ).persist()
        previous_df.unpersist()

    def total(self, aggregate: Callable[[Block], Sums]) -> Sums:
        """Sum ``aggregate(block)`` over all blocks. Requires at least one block."""
        sums = self._partial_sums(lambda block, _: aggregate(block)).collect()
        return _sum_by_part((row.part, pickle.loads(row.content)) for row in sums)[0]

    def totals(
        self, aggregate: Callable[[Block, int], Sums], finish: Callable[[Sums], Any]
    ) -> list:
        """Apply ``finish`` to each part's total, shuffling by part to run in parallel tasks."""
        if self._n_parts == 1:
            return [finish(self.total(lambda block: aggregate(block, 0)))]
        n_tasks = min(self._n_parts, self._cores)
        sums_df = self._partial_sums(aggregate).repartitionById(
            n_tasks, F.expr("int(part)")
        )
        results = sums_df.mapInArrow(partial(_merge, finish), _SCHEMA).collect()
        return [pickle.loads(row.content) for row in sorted(results)]

    def _partial_sums(self, aggregate: Callable[[Block, int], Sums]) -> DataFrame:
        """Tree-aggregate the blocks into at most ``FAN_IN`` partial sums per part."""
        n_parts = self._n_parts
        n_replicas = self._n_copies

        def aggregate_partition(batches: Batches) -> Batches:
            for first_part, entries in groupby(
                _deserialize(batches), key=itemgetter(0)
            ):
                blocks = [block for _, block in entries]
                for part in range(first_part, n_parts, n_replicas):
                    yield _serialize(
                        reduce(_add, (aggregate(block, part) for block in blocks)), part
                    )

        sums_df = self._frame.mapInArrow(aggregate_partition, _SCHEMA)
        n_sums = self._n_shares
        while n_sums > FAN_IN:
            n_sums = math.ceil(n_sums / FAN_IN)
            repartitioned_df = self._regroup(sums_df, n_parts, n_sums)
            sums_df = repartitioned_df.mapInArrow(
                partial(_merge, lambda total: total), _SCHEMA
            )
        return sums_df

    @staticmethod
    def _regroup(df: DataFrame, n_parts: int, partitions_per_part: int) -> DataFrame:
        """Repartition each part's rows evenly by task into ``partitions_per_part`` partitions."""
        partition_id = F.expr(
            f"int(part * {partitions_per_part} + task % {partitions_per_part})"
        )
        return df.repartitionById(n_parts * partitions_per_part, partition_id)

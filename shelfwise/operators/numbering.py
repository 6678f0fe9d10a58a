"""Assign consecutive row numbers without moving a whole table or group into a single partition.

Rows are numbered within buckets in parallel, then each bucket is offset by the total size of the
preceding buckets. The bucket count depends on the shuffle partition count, not the data volume,
which bounds the size of the broadcast offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import seeded_hash
from shelfwise.session import cached, checkpoint_frame, shuffle_partition_count

BUCKETS_PER_TASK = 4


def _sum_preceding(
    size: Column, group_cols: Sequence[Column | str], order_cols: Sequence
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(size).over(window), F.lit(0))


def _add_bucketed_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    sizes: Mapping[str, Column],
) -> DataFrame:
    bucket_cols = [*group_cols, "_bucket"]
    totals_df = df.groupBy(bucket_cols).agg(
        *(F.sum(size).alias(name) for name, size in sizes.items())
    )
    offset_exprs = (
        _sum_preceding(F.col(name), group_cols, ["_bucket"]).alias(name)
        for name in sizes
    )
    offsets_df = totals_df.select(
        *bucket_cols, F.struct(*offset_exprs).alias("_offset")
    )
    return (
        df.withColumns(
            {
                name: _sum_preceding(size, bucket_cols, order_cols)
                for name, size in sizes.items()
            }
        )
        .join(F.broadcast(offsets_df), bucket_cols, "left")
        .withColumns({name: F.col(name) + F.col("_offset")[name] for name in sizes})
        .select(*df.columns, *sizes)
        .drop("_bucket")
    )


def add_running_offsets(
    df: DataFrame, order_cols: Sequence[str], sizes: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum per entry in ``sizes``, ordered by the unique ``order_cols``."""
    # Range boundaries are sampled, so checkpoint to keep them stable for both readers and retries.
    with cached(df):
        partitioned_df = df.repartitionByRange(*order_cols).withColumn(
            "_bucket", F.spark_partition_id()
        )
        return _add_bucketed_offsets(
            checkpoint_frame(partitioned_df), [], order_cols, sizes
        )


def add_running_offset(
    df: DataFrame, order_cols: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``size`` over the unique ``order_cols``."""
    return add_running_offsets(df, order_cols, {output_col: size})


def number_within_segments(
    df: DataFrame, id_col: str, seed: str, output_col: str, n_balanced_segments: int = 1
) -> DataFrame:
    """Add ``output_col``: a 0-based row number per ``cluster``, in a reproducible random order.

    Rows known to be evenly distributed over ``n_balanced_segments`` need fewer buckets per segment.
    """
    n_buckets = max(
        1,
        BUCKETS_PER_TASK
        * shuffle_partition_count(df.sparkSession)
        // n_balanced_segments,
    )
    row_hash = seeded_hash(seed, id_col)
    # Buckets are hash ranges, so row numbers don't depend on the bucket count.
    bucketed_df = df.withColumn(
        "_bucket", F.shiftright(row_hash, 64 - n_buckets.bit_length())
    )
    return _add_bucketed_offsets(
        bucketed_df, ["cluster"], [row_hash, id_col], {output_col: F.lit(1)}
    )

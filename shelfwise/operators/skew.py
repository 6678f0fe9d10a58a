"""Key salting for skewed joins.

Adaptive query execution splits a partition that is large in bytes, but not one whose other side
comes directly from an aggregation, nor one that only becomes large through join fan-out. Here a hot
key's rows are distributed across salt buckets and the other side's matching rows are replicated to
each bucket, so joining on the key and ``SALT_COLUMN`` gives the same rows as the unsalted join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shuffle_partition_count

SALT_COLUMN = "lane"
ROWS_PER_SALT_BUCKET = 250_000
# Salt buckets are hash-partitioned, which balances load only with more buckets than tasks.
SALT_BUCKETS_PER_TASK = 4
# Limits the broadcast size. A key outside the top 10,000 accounts for under 0.01% of the work, and
# uses a single salt bucket like any non-skewed key.
MAX_HOT_KEYS = 10_000


def _find_hot_keys(key_stats: DataFrame, rows_per_lane: int) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (``_lanes``), or None if there are none.

    A key is hot if its estimated join size in rows (``_work``) exceeds ``rows_per_lane``.
    """
    spark = key_stats.sparkSession
    max_buckets = SALT_BUCKETS_PER_TASK * shuffle_partition_count(spark)
    n_buckets = F.least(F.ceil(F.col("_work") / rows_per_lane), F.lit(max_buckets))
    skewed_keys = key_stats.filter(F.col("_work") > rows_per_lane).orderBy(
        F.desc("_work")
    )
    hot_keys = (
        skewed_keys.limit(MAX_HOT_KEYS)
        .withColumn("_lanes", n_buckets)
        .drop("_work")
        .toArrow()
    )
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    distribute: Column,
    salt: Column,
) -> DataFrame:
    """Assign a row to one of its key's salt buckets if ``distribute``, else replicate it to all."""
    if hot_keys is None:
        return df.withColumn(SALT_COLUMN, F.lit(0))
    n_buckets = F.coalesce("_lanes", F.lit(1))
    buckets = F.when(distribute, F.array(F.pmod("_salt", n_buckets))).otherwise(
        F.sequence(F.lit(0), n_buckets - 1)
    )
    joined = df.withColumns({"_key": F.xxhash64(*keys), "_salt": salt}).join(
        hot_keys, "_key", "left"
    )
    # Use a sort-merge join: a broadcast join could leave all of a key's salt buckets in the one
    # task that reads its few replicated rows.
    return joined.select(*df.columns, F.explode(buckets).alias(SALT_COLUMN)).hint(
        "merge"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[Column | str],
    how: str = "left",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left, semi or inner join a skewed ``df`` to a ``lookup`` that has few rows per key.

    The ``row_id`` columns distinguish rows with the same join key and are hashed to form the salt.
    The keys of ``df`` are counted eagerly to detect skew.
    """
    key_stats = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.count("*").alias("_work")
    )
    hot_keys = _find_hot_keys(key_stats, rows_per_lane)
    salted = _add_salt(df, keys, hot_keys, F.lit(True), F.xxhash64(*row_id))
    replicated = _add_salt(lookup, keys, hot_keys, F.lit(False), F.lit(0))
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a many-to-many inner join.

    Each hot key's larger side is distributed across salt buckets and its smaller side replicated.
    The salt is derived from row position, so exact duplicates are distributed too. Both sides must
    therefore be table scans or checkpoints, which a retried task reads in the same order.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("_left")).union(
        right.select(key_hash, F.lit(False))
    )
    n_left = F.count_if("_left")
    n_right = F.count_if(~F.col("_left"))
    key_stats = tagged_keys.groupBy("_key").agg(
        F.greatest(n_left.cast("double") * n_right, F.count("*")).alias("_work"),
        (n_left >= n_right).alias("_deal_left"),
    )
    hot_keys = _find_hot_keys(key_stats, rows_per_lane)
    salt = F.xxhash64(F.monotonically_increasing_id())
    return (
        _add_salt(left, keys, hot_keys, F.col("_deal_left"), salt),
        _add_salt(right, keys, hot_keys, ~F.col("_deal_left"), salt),
    )

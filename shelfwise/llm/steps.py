"""Helpers for multi-step operators: checkpointing and size-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import lookup_join
from shelfwise.session import checkpoint_frame, configured

# This many rows of a few numeric columns take about 100 MB per executor.
MAX_BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    # The setting is read when a DataFrame is created, not when it is executed.
    with configured(df.sparkSession, cleanup_conf):
        df = df.select("*")
    return checkpoint_frame(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Count a checkpointed, numeric-only ``df`` to check whether it is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint ``df`` for a broadcast join if ``is_broadcastable``, otherwise for a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on skewed keys: broadcast ``lookup_df`` if ``is_broadcastable``, otherwise use salting."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df.hint("merge"), keys, df.columns, how)

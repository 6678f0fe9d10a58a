"""Bounded, deterministic stratified sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import create_local_frame

MAX_LABELS = 1_000
_HASH_RANGE = 1 << 53


def label_counts(df: DataFrame, key_col: str) -> dict:
    """Estimate the distinct key count per non-null ``label``, for at most ``MAX_LABELS`` labels."""
    n_keys = F.greatest(F.approx_count_distinct(key_col, 0.04), F.lit(1))
    counts = df.filter("label IS NOT NULL").groupBy("label").agg(n_keys)
    count_rows = counts.orderBy("label").limit(MAX_LABELS + 1).collect()
    if len(count_rows) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} different labels")
    return dict(map(tuple, count_rows))


def sample_per_label(
    df: DataFrame, counts: dict, key_col: str, rows_per_label: int
) -> DataFrame:
    """Sample up to ``rows_per_label`` distinct rows per label in ``counts``, ranked in ``place``.

    Rows are sampled by a hash of ``key_col``. A threshold derived from the counts filters them
    map-side, so only about twice the sample size is shuffled.
    """
    n_candidates = 2 * rows_per_label + 50
    thresholds = create_local_frame(
        df.sparkSession,
        [
            (label, min(_HASH_RANGE, _HASH_RANGE * n_candidates // n))
            for label, n in counts.items()
        ],
        f"label {df.schema['label'].dataType.simpleString()}, below long",
    )
    hashed = df.join(F.broadcast(thresholds), "label").withColumn(
        "draw", F.pmod(F.xxhash64(key_col), F.lit(_HASH_RANGE))
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", key_col))
    return (
        hashed.filter("draw < below")
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= rows_per_label)
        .drop("draw", "below")
    )

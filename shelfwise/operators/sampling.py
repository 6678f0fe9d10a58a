"""Train/test splitting and class weights for labelled products."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import seeded_hash
from shelfwise.session import shuffle_partition_count
from shelfwise.vocabulary import N_SEGMENTS

TEST_SHARE = Fraction(1, 5)
# Limits the size of the hash histogram that a split collects to the driver.
MAX_BUCKETS = 65_535


@dataclass(frozen=True)
class Labelled:
    """Products with a ``cluster`` label, plus the row count of each non-empty cluster."""

    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def count(cls, df: DataFrame) -> "Labelled":
        """Create an instance from ``df`` by counting the rows in each cluster."""
        return cls(df, dict(sorted(df.groupBy("cluster").count().collect())))

    @property
    def n_rows(self) -> int:
        """The number of products."""
        return sum(self.sizes.values())

    @property
    def n_segments(self) -> int:
        """The number of class probabilities output by a model trained on these products."""
        return max(N_SEGMENTS, 1 + max(self.sizes, default=0))


def lookup_by_cluster(values: Mapping[int, int | float | Column]) -> Column:
    """Look up the row's ``cluster`` in ``values``, returning null if it is missing."""
    cases = (
        F.when(F.col("cluster") == cluster, value) for cluster, value in values.items()
    )
    return F.coalesce(*cases, F.lit(None))


def allocate_test_quotas(
    sizes: Mapping[int, int], test_share: Fraction
) -> dict[int, int]:
    """Allocate test rows in proportion to cluster size, using the largest remainder method."""
    n_rows = sum(sizes.values())
    n_test = math.ceil(n_rows * test_share)
    quotas = {cluster: n_test * size // n_rows for cluster, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda cluster: (-(n_test * sizes[cluster] % n_rows), cluster)
    )
    for cluster in by_remainder[: n_test - sum(quotas.values())]:
        quotas[cluster] += 1
    return quotas


def _find_test_cutoffs(
    hashed: DataFrame, histogram: list, quotas: Mapping[int, int]
) -> list:
    """Return the cluster, hash and product ID of each cluster's last test row in hash order."""
    remaining = dict(quotas)
    cutoff_buckets = {}
    cutoff_ranks = {}
    for cluster, bucket, count in histogram:
        if 0 < remaining[cluster] <= count:
            cutoff_buckets[cluster], cutoff_ranks[cluster] = bucket, remaining[cluster]
        remaining[cluster] -= count
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy("draw", "pdt_id"))
    ranked = hashed.filter(
        F.col("bucket") == lookup_by_cluster(cutoff_buckets)
    ).withColumn("rank", rank)
    cutoffs = ranked.filter(F.col("rank") == lookup_by_cluster(cutoff_ranks))
    return cutoffs.select("cluster", "draw", "pdt_id").collect()


class StratifiedSplit:
    """An exact, deterministic split: a cluster's test rows are those with the lowest ID hashes.

    The full table is not sorted or shuffled. A histogram of the hashes locates the small bucket in
    which each cluster reaches its quota, and only that bucket is ranked. Its last test row is the
    cutoff, so any row can be assigned to train or test with a simple comparison.
    """

    def __init__(
        self, products: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = 1
    ):
        id_hash = seeded_hash(f"split {seed}", "pdt_id").alias("draw")
        n_buckets = min(MAX_BUCKETS, 8 * shuffle_partition_count(products.sparkSession))
        bucket = F.shiftright(id_hash, 64 - n_buckets.bit_length()).alias("bucket")
        hashed = products.select("cluster", bucket, id_hash, "pdt_id")
        histogram = sorted(hashed.groupBy("cluster", "bucket").count().collect())
        sizes = Counter()
        for cluster, _, count in histogram:
            sizes[cluster] += count
        quotas = allocate_test_quotas(sizes, test_share)
        cutoffs = {
            cluster: F.struct(F.lit(cutoff_hash).cast("bigint"), F.lit(pdt_id))
            for cluster, cutoff_hash, pdt_id in _find_test_cutoffs(
                hashed, histogram, quotas
            )
        }
        self._is_test = F.coalesce(
            F.struct(id_hash, "pdt_id") <= lookup_by_cluster(cutoffs), F.lit(False)
        )
        self._train_sizes = dict(sizes - Counter(quotas))

    def mark(self, products: DataFrame) -> DataFrame:
        """Add a ``split`` column containing 'train' or 'test'."""
        return products.withColumn(
            "split", F.when(self._is_test, "test").otherwise("train")
        )

    def train(self, products: DataFrame) -> Labelled:
        """Return the training set."""
        return Labelled(products.filter(~self._is_test), self._train_sizes)


def add_class_weights(products: Labelled) -> DataFrame:
    """Add ``cluster_size`` and a balanced class ``weight``, so all clusters contribute equally."""
    with_size = products.rows.withColumn(
        "cluster_size", lookup_by_cluster(products.sizes).cast("bigint")
    )
    weight = products.n_rows / (len(products.sizes) * F.col("cluster_size"))
    return with_size.withColumn("weight", weight)

"""Profile existing segments and assign rows to them using per-segment summary statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import double_sql, squared_distance_sql
from shelfwise.operators.sampling import lookup_by_cluster
from shelfwise.operators.scaling import FeatureRanges
from shelfwise.vocabulary import FEATURES

UNASSIGNED = -1


def _feature_moments(labelled: DataFrame) -> DataFrame:
    """Compute summary statistics per cluster and unscaled feature in a single aggregation.

    The mean is clamped to [min, max] so that it is exact when all values are equal.
    """
    feature_structs = ", ".join(
        f"named_struct('feature', '{name}', 'n_products', count(*),"
        f" 'mean_value', least(greatest(avg({name}), min({name})), max({name})),"
        f" 'min_value', double(min({name})), 'max_value', double(max({name})),"
        f" 'variance', var_pop({name}))"
        for name in FEATURES
    )
    segment_stats = labelled.groupBy("cluster").agg(
        F.expr(f"array({feature_structs}) AS features")
    )
    return segment_stats.select("cluster", F.inline("features"))


def profile_segments(labelled: DataFrame) -> DataFrame:
    """Return each feature's per-segment statistics and the share of variance segments explain."""
    window = Window.partitionBy("feature")
    size = F.col("n_products")
    mean = F.col("mean_value")
    overall_mean = F.sum(size * mean).over(window) / F.sum(size).over(window)
    ss_between = F.sum(size * F.col("offset") ** 2).over(window)
    ss_within = F.sum(size * F.col("variance")).over(window)
    has_variance = F.min("min_value").over(window) < F.max("max_value").over(window)
    derived_columns = {
        "std_value": F.sqrt("variance"),
        "explained_share": F.when(
            has_variance, F.try_divide(ss_between, ss_between + ss_within)
        ),
    }
    moments = _feature_moments(labelled).withColumn("offset", mean - overall_mean)
    return moments.withColumns(derived_columns).drop("variance", "offset")


def _argmin_cluster(distances: Mapping[int, str]) -> tuple[Column, Column]:
    """Return the argmin cluster and the minimum of per-cluster SQL distance expressions.

    Ties go to the lowest cluster ID. The cluster column is non-nullable; otherwise Spark would push
    a null check below any join on it, duplicating all the distance calculations.
    """
    min_sql = f"least({', '.join([*distances.values(), 'double(NULL), NULL'])})"
    cases = " ".join(
        f"WHEN {distances[cluster]} THEN {cluster}" for cluster in sorted(distances)
    )
    cluster_sql = (
        f"CASE {min_sql} {cases} ELSE {UNASSIGNED} END"
        if distances
        else str(UNASSIGNED)
    )
    return F.expr(cluster_sql), F.expr(min_sql)


@dataclass(frozen=True)
class Segments:
    """Each segment's size, plus its centroid and total variance in scaled feature space."""

    ranges: FeatureRanges
    sizes: dict[int, int]
    centres: dict[int, np.ndarray]
    variances: dict[int, float]

    @classmethod
    def summarise(cls, labelled: DataFrame) -> "Segments":
        """Summarise unscaled, labelled products in one pass."""
        rows = sorted(_feature_moments(labelled).collect(), key=lambda row: row.cluster)
        sizes = {row.cluster: row.n_products for row in rows}
        moments = [
            (row.mean_value, row.min_value, row.max_value, row.variance) for row in rows
        ]
        stats = np.array(moments or np.zeros((len(FEATURES), 4)))
        mean, low, high, variance = stats.T.reshape(4, -1, len(FEATURES))
        ranges = FeatureRanges(low.min(0).tolist(), high.max(0).tolist())
        centres = (mean - ranges.low) / ranges.spans
        variances = (variance / ranges.spans**2).sum(1)
        return cls(
            ranges, sizes, dict(zip(sizes, centres)), dict(zip(sizes, variances))
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Scale ``df`` and add the ``cluster`` and ``distance`` of each row's nearest centroid."""
        return assign_to_centres(self.ranges.scale(df), self.centres)

    def silhouettes(self, labelled: DataFrame) -> DataFrame:
        """Return each product's squared Euclidean silhouette score and nearest other segment.

        No pairwise distances are needed: the mean squared distance to a segment's products equals
        the squared distance to its centroid plus its variance.
        """
        mean_distances = {
            f"to_{cluster}": F.expr(
                f"{squared_distance_sql(FEATURES, centre)} + {double_sql(self.variances[cluster])}"
            )
            for cluster, centre in self.centres.items()
        }
        intra_distances = {
            c: F.col(f"to_{c}") * n / (n - 1) for c, n in self.sizes.items() if n > 1
        }
        next_cluster, inter_distance = _argmin_cluster(
            {c: f"IF(cluster = {c}, NULL, to_{c})" for c in self.sizes}
        )
        with_distances = self.ranges.scale(labelled).withColumns(mean_distances)
        silhouette = F.expr(
            "coalesce(try_divide(other - own, greatest(own, other)), 0)"
        )
        return with_distances.withColumns(
            {"own": lookup_by_cluster(intra_distances), "other": inter_distance}
        ).select(
            "pdt_id",
            "cluster",
            F.when(F.isnotnull("other"), next_cluster).alias("next_cluster"),
            F.when(F.isnotnull("other"), silhouette).alias("silhouette"),
        )


def assign_to_centres(df: DataFrame, centres: Mapping[int, np.ndarray]) -> DataFrame:
    """Set ``cluster`` and ``distance`` from the nearest centroid; ties go to the lowest ID."""
    squared_distances = {
        f"_to_{c}": F.expr(squared_distance_sql(FEATURES, centre))
        for c, centre in centres.items()
    }
    cluster, min_squared = _argmin_cluster(
        {cluster: f"_to_{cluster}" for cluster in centres}
    )
    assigned = df.withColumns(squared_distances).withColumns(
        {"cluster": cluster, "distance": F.sqrt(min_squared)}
    )
    return assigned.drop(*squared_distances)


def count_cluster_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count products for each pair of old and new cluster; -1 means unassigned."""
    old = before.select("pdt_id", F.col("cluster").alias("old_cluster"))
    new = after.select("pdt_id", F.col("cluster").alias("new_cluster"))
    transitions = (
        old.join(new, "pdt_id", "full")
        .fillna(UNASSIGNED)
        .groupBy("old_cluster", "new_cluster")
        .agg(F.count("*").alias("n_products"))
    )
    old_cluster_size = F.sum("n_products").over(Window.partitionBy("old_cluster"))
    return transitions.withColumn("share", F.col("n_products") / old_cluster_size)

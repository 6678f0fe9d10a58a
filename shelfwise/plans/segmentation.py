"""Jobs that cluster products into segments and evaluate the segments."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.models.kmeans import Clustering, fit_kmeans, refine_segments
from shelfwise.operators.features import build_features
from shelfwise.operators.scaling import FeatureRanges
from shelfwise.operators.segments import (
    Segments,
    assign_to_centres,
    count_cluster_transitions,
    profile_segments,
)
from shelfwise.plans.preparation import product_features, read_listings_and_answers
from shelfwise.session import resolve_output_dir, create_local_frame
from shelfwise.sources import schemas
from shelfwise.sources.inputs import read_table
from shelfwise.sources.tables import StoredTable
from shelfwise.vocabulary import FEATURES, N_SEGMENTS

_CENTRES_SCHEMA = (
    f"cluster int, {schemas.SCALED_FEATURE_FIELDS}, n_products bigint, cost double"
)


def _select_best_clustering(starts: list[Clustering]) -> Clustering | None:
    return min(starts, key=lambda run: run.cost, default=None)


def _centre_rows(clustering: Clustering) -> Iterator[tuple]:
    for cluster, centroid in enumerate(clustering.centres.tolist()):
        yield cluster, *centroid, round(clustering.sizes[cluster]), clustering.costs[
            cluster
        ]


def label_products(
    features: DataFrame, scale: bool, n_segments: int = N_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add ``cluster`` from the best of ten k-means runs, numbering segments by ascending price."""
    if n_segments < 1:
        raise ValueError("n_segments must be positive")
    points = features.withColumn("product", F.struct("*"))
    if scale:
        points = FeatureRanges.fit(features).scale(points)
    best_run = _select_best_clustering(
        fit_kmeans(points, [n_segments], seed=seed)[n_segments]
    )
    centroids = sorted(
        best_run.centres if best_run else [],
        key=lambda centroid: centroid[FEATURES.index("price")],
    )
    return assign_to_centres(points, dict(enumerate(centroids))).select(
        "product.*", "cluster"
    )


def segment_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scale: bool = False,
    n_segments: int = N_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Write the feature table, cluster the products into segments and write the labelled table.

    Unless ``scale`` is set, price dominates the other features and the segments are price bands.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{base_dir}/segments", schemas.PRODUCT_SEGMENTS_SCHEMA)
    features = product_features(spark, data_dir, base_dir)
    table.replace(label_products(features, scale, n_segments, seed))
    return table.read()


def segment_products_scaled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: int = N_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Fit and store segments on scaled features, so price doesn't dominate scores and skin type."""
    return segment_products(spark, data_dir, output_dir, True, n_segments, seed)


def _read_scaled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "labeled_products")
    return FeatureRanges.fit(labelled).scale(labelled)


def kmeans_fit(
    spark: SparkSession, data_dir: str, seed: int = 0, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return the scaled centroids of ten k-means runs, flagging the best run as ``chosen``."""
    runs = fit_kmeans(_read_scaled_products(spark, data_dir), [n_segments], seed=seed)[
        n_segments
    ]
    best_run = _select_best_clustering(runs)
    rows = [
        (run_index, *row, run is best_run)
        for run_index, run in enumerate(runs)
        for row in _centre_rows(run)
    ]
    return create_local_frame(
        spark, rows, f"start_no int, {_CENTRES_SCHEMA}, chosen boolean"
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Iterable[int] = range(2, 11),
    seed: int = 0,
) -> DataFrame:
    """Return the lowest-cost clustering for each k, to evaluate the choice of five segments."""
    runs_by_k = fit_kmeans(
        _read_scaled_products(spark, data_dir), cluster_counts, seed=seed
    )
    best_by_k = {
        k: _select_best_clustering(runs) for k, runs in runs_by_k.items() if runs
    }
    rows = [
        (k, *row)
        for k, run in best_by_k.items()
        if len(run.centres) == k
        for row in _centre_rows(run)
    ]
    return create_local_frame(spark, rows, f"k int, {_CENTRES_SCHEMA}")


def resegment_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the stored segments' centroids, so cluster IDs stay stable."""
    labelled = read_table(spark, data_dir, "labeled_products")
    segments = Segments.summarise(labelled)
    scaled = segments.ranges.scale(labelled)
    centroids, n_iterations = refine_segments(
        scaled, sum(segments.sizes.values()), segments.centres
    )
    assignments = assign_to_centres(
        scaled.withColumnRenamed("cluster", "old_cluster"), centroids
    )
    return assignments.select(
        "pdt_id",
        "old_cluster",
        "cluster",
        "distance",
        F.lit(n_iterations).alias("n_rounds"),
    )


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current products to last season's segments by nearest centroid, without refitting."""
    segments = Segments.summarise(read_table(spark, data_dir, "labeled_products"))
    assignments = segments.assign(
        build_features(*read_listings_and_answers(spark, data_dir))
    )
    return assignments.select("pdt_id", "cluster", "distance")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions since last season, including added and removed products."""
    labelled = read_table(spark, data_dir, "labeled_products")
    return count_cluster_transitions(labelled, cluster_assign(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment by feature and identify the features that distinguish the segments."""
    return profile_segments(read_table(spark, data_dir, "labeled_products"))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's silhouette score and its nearest other segment."""
    labelled = read_table(spark, data_dir, "labeled_products")
    return Segments.summarise(labelled).silhouettes(labelled)

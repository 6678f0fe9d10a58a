"""Find the k nearest products for any number of queries, without a cross join.

A small catalog is indexed and broadcast, so queries need no join. A large catalog is spatially
partitioned into tiles. Each distinct query first probes its home tile (the one containing it) to
get a search radius, then only the other tiles within that radius. Both strategies return the same
neighbours.

For approximate search, each tile of a large catalog is padded with the products just outside its
boundary, and a query probes only its home tile.
"""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import to_list_array
from shelfwise.functions.kdtree import DISTANCE_DECIMALS, LEAF_SIZE, NO_POINT, KdTree
from shelfwise.operators import tiles
from shelfwise.operators.batches import Rows, as_matrix, with_batch_columns
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tiles import TiledCatalog, Tiles, fits_broadcast, sample_points
from shelfwise.session import cached, checkpoint_frame, repartition_across_cores
from shelfwise.sources import filesystem
from shelfwise.vocabulary import FEATURES, MEASURES

# The field order makes these structs sort by rounded squared distance, then by product id.
_NEIGHBOUR_TYPE = "struct<nearness double, pdt_id string, cluster int, distance double>"
_NEIGHBOURS_FIELD = f"neighbours array<{_NEIGHBOUR_TYPE}>"
# Tile padding, as a fraction of the typical k-th neighbour distance of the tile's products.
TILE_MARGIN = 0.5


class _LocalIndex:
    """In-memory k-d tree index over products that fit in a single task."""

    def __init__(self, products: pa.Table, columns: Sequence[str]):
        products = products.sort_by("pdt_id")
        self.columns = columns
        self.labels = [
            products[name].combine_chunks() for name in ("pdt_id", "cluster")
        ]
        self.tree = KdTree(as_matrix(products, columns), len(FEATURES))

    def search(
        self,
        queries: Rows,
        k: int,
        slack: float,
        max_sq_distance: np.ndarray | float = np.inf,
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours and the squared radius that bounds any better match."""
        indices, sq_distances = self.tree.nearest(
            as_matrix(queries, self.columns), k, max_sq_distance, slack
        )
        rounded_sq_distances = sq_distances.round(DISTANCE_DECIMALS)
        is_valid = indices != NO_POINT
        fields = [
            rounded_sq_distances[is_valid],
            *(label.take(indices[is_valid]) for label in self.labels),
        ]
        entries = pa.StructArray.from_arrays(
            [*fields, np.sqrt(sq_distances[is_valid])],
            ["nearness", "pdt_id", "cluster", "distance"],
        )
        return (
            to_list_array(is_valid.nonzero()[0], len(is_valid), entries),
            rounded_sq_distances[:, -1],
        )


class NeighbourIndex:
    """k-nearest-neighbour index over ``products``, which have an id, a cluster and scaled features.

    ``upper_bound_cols`` are columns of both products and queries; a neighbour's values must not
    exceed the query's. A ``slack`` above 1 trades accuracy for speed: each returned neighbour is
    then at most ``slack`` times as far away as the true neighbour of the same rank.
    """

    def __init__(
        self,
        products: DataFrame,
        k: int,
        upper_bound_cols: Sequence[str] = (),
        slack: float = 1.0,
        broadcast_rows: int | None = None,
    ):
        broadcast_rows = broadcast_rows or tiles.BROADCAST_ROWS
        self._k = k
        self._slack = slack
        self._columns = [*FEATURES, *upper_bound_cols]
        # Among products with identical features, only the k lowest ids can be neighbours. Spark
        # applies this group limit on the map side, regardless of group size.
        feature_window = Window.partitionBy(self._columns).orderBy("pdt_id")
        candidates_df = (
            products.withColumn("_nth", F.row_number().over(feature_window))
            .filter(F.col("_nth") <= k)
            .select("pdt_id", "cluster", *self._columns)
        )
        self._contenders = candidates_df
        self._shelf = None
        self._tiles = None
        if fits_broadcast(products, broadcast_rows):
            self._shelf = _LocalIndex(candidates_df.toArrow(), self._columns)
        else:
            with cached(candidates_df):
                self._tiles = TiledCatalog.build(
                    candidates_df, self._columns, len(FEATURES), broadcast_rows
                )

    def save(self, path: str) -> None:
        """Save the index to the new directory ``path``. Upper-bound columns are not supported."""
        if self._tiles:
            self._tiles.save(path)
        else:
            self._contenders.write.parquet(f"{path}/shelf")

    @classmethod
    def load(cls, spark: SparkSession, path: str, k: int) -> Self:
        """Load an index written by ``save`` for exact search of ``k`` neighbours."""
        index = cls.__new__(cls)
        index._k, index._slack, index._columns = k, 1.0, list(FEATURES)
        index._contenders = index._shelf = index._tiles = None
        if filesystem.exists(spark, f"{path}/shelf"):
            index._contenders = spark.read.parquet(f"{path}/shelf")
            index._shelf = _LocalIndex(index._contenders.toArrow(), index._columns)
        else:
            index._tiles = TiledCatalog.load(spark, path, len(FEATURES))
        return index

    def search(self, queries: DataFrame, query_id_col: str) -> DataFrame:
        """Add ``neighbours``, nearest first, with their ``pdt_id``, ``cluster`` and ``distance``.

        ``query_id_col`` must uniquely identify each query. Ties resolve to the lower product id.
        """
        if self._tiles:
            queries = checkpoint_frame(queries)
            neighbours_df = self._search_tiles(queries.select(self._columns).distinct())
            joined_df = lookup_join(
                queries, neighbours_df, self._columns, [query_id_col]
            )
            return joined_df.select(*queries.columns, "neighbours")
        local_index = self._shelf
        k = self._k
        slack = self._slack
        return with_batch_columns(
            repartition_across_cores(queries, query_id_col),
            _NEIGHBOURS_FIELD,
            lambda batch: local_index.search(batch, k, slack)[:1],
        )

    def _search_tiles(self, points: DataFrame) -> DataFrame:
        """Add ``neighbours`` to distinct query points."""
        home_results_df = checkpoint_frame(self._visit_home_tiles(points))
        probes = home_results_df.select(
            "point", *self._columns, "radius", F.explode("tiles").alias("tile")
        )
        # Each point collects at most k entries from each of the few tiles within its radius.
        other_results_df = (
            self._visit_other_tiles(probes)
            .filter(F.size("neighbours") > 0)
            .groupBy("point")
            .agg(F.flatten(F.collect_list("neighbours")).alias("others"))
        )
        candidates = F.concat("neighbours", F.coalesce("others", F.array()))
        top_k = F.slice(F.sort_array(candidates), 1, self._k).alias("neighbours")
        return home_results_df.join(other_results_df, "point", "left").select(
            *self._columns, top_k
        )

    def _visit_home_tiles(self, points: DataFrame) -> DataFrame:
        """Add each point's home-tile neighbours, search ``radius`` and other ``tiles`` to probe."""
        tile_map = self._tiles.map
        columns = self._columns
        k = self._k
        slack = self._slack

        def assign_home_tile(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [
                tile_map.first_tile[tile_map.sample.leaf_of(as_matrix(batch, columns))]
            ]

        def search_tile(probes: pa.Table, products: pa.Table) -> pa.Table:
            neighbours, sq_radius = _LocalIndex(products, columns).search(
                probes, k, slack
            )
            query_points = tile_map.cells.within_bounds(as_matrix(probes, columns))
            # If the tile has fewer than k eligible products, use the sample to bound the radius.
            is_incomplete = np.isinf(sq_radius)
            _, sample_sq_distances = tile_map.sample.nearest(
                query_points[:, is_incomplete], k
            )
            sq_radius[is_incomplete] = sample_sq_distances[:, -1].round(
                DISTANCE_DECIMALS
            )
            pruning_bound = np.where(is_incomplete, sq_radius, sq_radius / slack**2)
            candidate_tiles = tile_map.tiles_reached(
                len(pruning_bound),
                lambda i, node: tile_map.cells.gaps(query_points, i, node)
                <= pruning_bound[i],
            )
            results = pa.table(
                {
                    "neighbours": neighbours,
                    "radius": sq_radius,
                    "tiles": candidate_tiles,
                }
            )
            passthrough = probes.drop_columns("lane")
            return pa.table(
                passthrough.columns + results.columns,
                passthrough.column_names + results.column_names,
            )

        assigned_df = with_batch_columns(points, "tile int", assign_home_tile)
        probes = checkpoint_frame(
            assigned_df.withColumn("point", F.monotonically_increasing_id())
        )
        result_fields = StructType.fromDDL(
            f"{_NEIGHBOURS_FIELD}, radius double, tiles array<int>"
        )
        results_df = self._tiles.visit(
            probes, "point", search_tile, StructType([*probes.schema, *result_fields])
        )
        return results_df.withColumn("tiles", F.expr("array_remove(tiles, tile)"))

    def _visit_other_tiles(self, probes: DataFrame) -> DataFrame:
        """Search each probe's ``tile`` for neighbours within its ``radius``."""
        columns = self._columns
        k = self._k
        slack = self._slack

        def search_tile(tile_probes: pa.Table, products: pa.Table) -> pa.Table:
            sq_radius = tile_probes["radius"].to_numpy()
            neighbours, _ = _LocalIndex(products, columns).search(
                tile_probes, k, slack, sq_radius
            )
            return pa.table({"point": tile_probes["point"], "neighbours": neighbours})

        return self._tiles.visit(
            probes, "point", search_tile, f"point bigint, {_NEIGHBOURS_FIELD}"
        )


def _replicate_to_tiles(
    products: DataFrame, cells: KdTree, sq_margins: np.ndarray, k: int
) -> DataFrame:
    """Replicate each product to every ``tile`` whose padded region contains it.

    ``sq_margins`` holds the squared padding distance for each tree node.
    """
    candidates_df = products.select("pdt_id", "cluster", *FEATURES)

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Keep at most k products with identical features per batch to limit skew.
            batch = batch.sort_by(
                [(name, "ascending") for name in (*FEATURES, "pdt_id")]
            )
            points = as_matrix(batch, FEATURES)
            candidate_idx = np.flatnonzero(
                np.r_[[True] * k, (points[:, k:] != points[:, :-k]).any(0)]
            )
            points = points[:, candidate_idx[candidate_idx < batch.num_rows]]
            point_idx, tile_ids = cells.reach_leaves(
                points.shape[1],
                lambda i, node, coords=points: cells.gaps(coords, i, node)
                <= sq_margins[node],
            )
            yield batch.take(candidate_idx[point_idx]).append_column(
                "tile", pa.array(tile_ids, pa.int32())
            )

    return candidates_df.mapInArrow(
        replicate_batches, StructType([*candidates_df.schema]).add("tile", "integer")
    )


def search_approximate(
    products: DataFrame, queries: DataFrame, query_id_col: str, k: int, slack: float
) -> DataFrame:
    """Approximate ``NeighbourIndex.search``, shuffling a large catalog and the queries only once.

    For a small catalog, distances are at most ``slack`` times the true ones. For a large catalog,
    most neighbours are exact and the rest are close, with no error bound. A ``slack`` of 1 is
    always exact.
    """
    if slack == 1 or fits_broadcast(products, tiles.BROADCAST_ROWS):
        return NeighbourIndex(products, k, slack=slack).search(queries, query_id_col)
    points, tile_rows = sample_points(products, FEATURES, tiles.BROADCAST_ROWS)
    sample_tree = KdTree(points, len(FEATURES))
    # Distances scale as density ** (-1 / d), where d is the number of freely varying measures.
    kth_distances = np.sqrt(sample_tree.nearest(points, k + 1)[1][:, -1])
    median_distances = np.nanmedian(
        np.append(kth_distances, np.nan)[sample_tree.members], axis=1
    )
    margins = (
        TILE_MARGIN * median_distances * (LEAF_SIZE / tile_rows) ** (1 / len(MEASURES))
    )
    cells = sample_tree.with_leaf_regions()
    padded_df = _replicate_to_tiles(
        products, cells, sample_tree.roll_up(margins**2, np.maximum), k
    )

    def search_tile(probes: pa.Table, tile_products: pa.Table) -> pa.Table:
        neighbours, _ = _LocalIndex(tile_products, FEATURES).search(probes, k, 1.0)
        return probes.drop_columns(["tile", "lane"]).append_column(
            "neighbours", neighbours
        )

    def assign_home_tile(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [cells.leaf_of(as_matrix(batch, FEATURES))]

    probes = checkpoint_frame(with_batch_columns(queries, "tile int", assign_home_tile))
    schema = StructType([*queries.schema, *StructType.fromDDL(_NEIGHBOURS_FIELD)])
    return Tiles(padded_df, tile_rows).visit(probes, query_id_col, search_tile, schema)


def find_product_neighbours(
    products: DataFrame, k: int, slack: float = 1.0
) -> DataFrame:
    """Add ``neighbours``: each product's ``k`` nearest products, excluding itself.

    For any catalog size, each neighbour is at most ``slack`` times as far away as the true one of
    the same rank. A tiled catalog is searched exactly, since slack would not avoid any shuffle.
    """
    if slack != 1 and not fits_broadcast(products, tiles.BROADCAST_ROWS):
        slack = 1.0
    neighbours_df = NeighbourIndex(products, k + 1, slack=slack).search(
        products, "pdt_id"
    )
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["pdt_id"] != F.col("pdt_id")
    )
    return neighbours_df.withColumn("neighbours", F.slice(without_self, 1, k))


def explode_neighbours(
    neighbours_df: DataFrame, query_id_col: str, neighbour_id_col: str
) -> DataFrame:
    """Return one row per query and neighbour, with its 1-based rank (``place``) and ``distance``."""
    exploded_df = neighbours_df.select(
        query_id_col, F.posexplode("neighbours").alias("nth", "neighbour")
    )
    return exploded_df.select(
        query_id_col,
        (F.col("nth") + 1).alias("place"),
        F.col("neighbour.pdt_id").alias(neighbour_id_col),
        "neighbour.distance",
    )

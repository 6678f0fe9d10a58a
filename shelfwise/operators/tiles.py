"""Spatial partitioning of a catalog that is too large to broadcast.

A bounded sample is used to partition feature space into cells with similar row counts. Each query
is then shuffled only to its candidate cells, instead of being compared with every product.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.arrays import to_list_array, deduplicate_points, expand_ranges
from shelfwise.functions.kdtree import LEAF_SIZE, KdTree
from shelfwise.functions.numeric import seeded_hash
from shelfwise.operators.batches import as_matrix, with_batch_columns
from shelfwise.session import checkpoint_frame, shuffle_partition_count

# A catalog within both limits (about 50 MB) is broadcast. Larger ones are partitioned into tiles.
BROADCAST_ROWS = 200_000
BROADCAST_ID_BYTES = 16 << 20
# Tiles are this many times smaller than a broadcast, so that there are enough to keep cores busy.
TILES_PER_BROADCAST = 4
# Limits the sample size, and therefore the cell count. Past this limit, cells and tiles get larger.
MAX_SAMPLE_ROWS = 1_000_000
# Limits memory use per task. A cell that exceeds it is split across several tiles.
MAX_TILE_ROWS = 1_000_000
# Maximum number of probed tiles to list in an IN filter, which lets the scan prune all the others.
MAX_LISTED_TILES = 10_000


def fits_broadcast(products: DataFrame, broadcast_rows: int) -> bool:
    """Return whether the product count and total ID size are within the broadcast limits."""
    n_rows, id_bytes = products.selectExpr(
        "count(*)", "sum(octet_length(pdt_id))"
    ).first()
    return n_rows <= broadcast_rows and (id_bytes or 0) <= BROADCAST_ID_BYTES


def _assign_id_ranges(
    spark: SparkSession, name: str, keys: pa.Array, counts: np.ndarray
) -> DataFrame:
    """Assign each cell or tile ``_count`` consecutive IDs starting at ``_first``."""
    ranges = pa.table(
        {name: keys, "_first": counts.cumsum() - counts, "_count": counts}
    )
    ranges_df = spark.createDataFrame(ranges)
    return F.broadcast(ranges_df) if len(ranges) <= MAX_SAMPLE_ROWS else ranges_df


class TileMap:
    """Spatial index for routing queries to tiles. Each leaf of the sample's k-d tree is a cell."""

    def __init__(
        self,
        tree: KdTree,
        cell_totals: pa.Table,
        columns: Sequence[str],
        tile_rows: int,
    ):
        bounds = (
            as_matrix(cell_totals, [f"{agg}_{name}" for name in columns])
            for agg in ("min", "max")
        )
        self.sample = tree
        self.cells = tree.with_leaf_boxes(*bounds)
        self.n_tiles = np.maximum(1, cell_totals["n_rows"].to_numpy() // tile_rows)
        self.first_tile = self.n_tiles.cumsum() - self.n_tiles

    def tiles_reached(
        self,
        n_queries: int,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.ListArray:
        """Return each query's candidate tiles, using ``should_visit`` to prune the tree search."""
        query_ids, cell_ids = self.cells.reach_leaves(n_queries, should_visit)
        first_tile = self.first_tile[cell_ids]
        pair_indices, tile_ids = expand_ranges(
            first_tile, first_tile + self.n_tiles[cell_ids]
        )
        return to_list_array(
            query_ids[pair_indices], n_queries, tile_ids.astype(np.int32)
        )


def sample_points(
    products: DataFrame, columns: Sequence[str], broadcast_rows: int
) -> tuple[np.ndarray, int]:
    """Return the distinct points of a bounded sample and the target row count per tile.

    The sample is sized to give about one k-d tree leaf per tile.
    """
    n_products = products.count()
    n_cells = math.ceil(n_products * TILES_PER_BROADCAST / broadcast_rows)
    n_sampled = min(MAX_SAMPLE_ROWS, LEAF_SIZE * n_cells)
    sampled = products.filter(
        F.pmod(seeded_hash("tiles", "pdt_id"), n_products) < n_sampled
    )
    points, _ = deduplicate_points(
        as_matrix(sampled.select(*columns).toArrow(), columns)
    )
    return points, min(MAX_TILE_ROWS, math.ceil(n_products * LEAF_SIZE / n_sampled))


@dataclass(frozen=True)
class Tiles:
    """``products`` with a ``tile`` ID column, where each tile has about ``tile_rows`` rows."""

    products: DataFrame
    tile_rows: int

    def visit(
        self,
        probes: DataFrame,
        probe_id: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup probes and products by ``tile`` and run ``func(probes, products)`` on each group.

        A tile with many probes is replicated across salt buckets, so both inputs to each call are
        bounded. Buckets are assigned to tasks round-robin in order of load, since hash partitioning
        a few large groups would cause skew. ``probes`` is read twice and should be checkpointed.
        """
        spark = probes.sparkSession
        probe_counts = probes.groupBy("tile").count().toArrow()
        n_buckets = -(-probe_counts["count"].to_numpy() // self.tile_rows)
        order = np.argsort(-probe_counts["count"].to_numpy() / n_buckets)
        bucket_ranges = _assign_id_ranges(
            spark, "tile", probe_counts["tile"].take(order), n_buckets[order]
        )
        candidates = self.products
        if len(probe_counts) <= MAX_LISTED_TILES:
            tile_ids = ", ".join(map(str, [-1, *probe_counts["tile"].to_pylist()]))
            candidates = candidates.filter(f"tile IN ({tile_ids})")

        def group_by_salt_bucket(df: DataFrame, salt: Column) -> GroupedData:
            salted = df.join(bucket_ranges, "tile").select(
                *df.columns, "_first", salt.alias("_nth")
            )
            bucket = (F.col("_first") + F.col("_nth")).cast("int").alias("lane")
            partitioned = salted.select(*df.columns, bucket).repartitionById(
                shuffle_partition_count(spark), "lane"
            )
            return partitioned.groupBy("lane")

        probe_groups = group_by_salt_bucket(
            probes, F.pmod(F.xxhash64(probe_id), F.col("_count"))
        )
        product_groups = group_by_salt_bucket(
            candidates, F.expr("explode(sequence(0, _count - 1))")
        )
        return probe_groups.cogroup(product_groups).applyInArrow(func, schema)


@dataclass(frozen=True)
class TiledCatalog(Tiles):
    """Products spatially partitioned into disjoint tiles that each fit in one task's memory.

    ``sample`` holds the points that define the cells, and ``cell_totals`` the per-cell aggregates.
    """

    sample: pa.Table
    cell_totals: pa.Table
    map: TileMap

    @classmethod
    def build(
        cls,
        products: DataFrame,
        columns: Sequence[str],
        n_coordinates: int,
        broadcast_rows: int,
        cell_aggs: Sequence[Column] = (),
    ) -> Self:
        """Partition ``products`` into tiles by ``columns``; add ``cell_aggs`` to the cell totals."""
        points, tile_rows = sample_points(products, columns, broadcast_rows)
        tree = KdTree(points, n_coordinates)
        with_cell = checkpoint_frame(
            with_batch_columns(
                products,
                "cell int",
                lambda batch: [tree.leaf_of(as_matrix(batch, columns))],
            )
        )
        bound_exprs = (
            F.expr(f"{agg}({c}) AS {agg}_{c}")
            for agg in ("min", "max")
            for c in columns
        )
        totals_df = with_cell.groupBy("cell").agg(
            F.count("*").alias("n_rows"), *bound_exprs, *cell_aggs
        )
        cell_totals = totals_df.toArrow().sort_by("cell")
        tile_map = TileMap(tree, cell_totals, columns, tile_rows)
        tile_ranges = _assign_id_ranges(
            products.sparkSession, "cell", cell_totals["cell"], tile_map.n_tiles
        )
        tile = (F.col("_first") + F.pmod(F.xxhash64("pdt_id"), F.col("_count"))).cast(
            "int"
        )
        tiled = with_cell.join(tile_ranges, "cell").select(
            *products.columns, tile.alias("tile")
        )
        return cls(
            tiled,
            tile_rows,
            pa.table(list(points), list(columns)),
            cell_totals,
            tile_map,
        )

    def save(self, folder: str) -> None:
        """Write the tile map and products, partitioned by ``tile`` to enable partition pruning."""
        spark = self.products.sparkSession
        totals_df = spark.createDataFrame(self.cell_totals)
        totals_df.withColumn("tile_rows", F.lit(self.tile_rows)).write.parquet(
            f"{folder}/cells"
        )
        spark.createDataFrame(self.sample).write.parquet(f"{folder}/sample")
        self.products.repartition("tile").write.partitionBy("tile").parquet(
            f"{folder}/tiles"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, n_coordinates: int) -> Self:
        """Load a catalog written by ``save``. Only the tile map is read eagerly."""
        sample = spark.read.parquet(f"{folder}/sample").toArrow()
        cell_totals = spark.read.parquet(f"{folder}/cells").toArrow().sort_by("cell")
        points, _ = deduplicate_points(as_matrix(sample, sample.column_names))
        tile_rows = cell_totals["tile_rows"][0].as_py()
        tile_map = TileMap(
            KdTree(points, n_coordinates), cell_totals, sample.column_names, tile_rows
        )
        return cls(
            spark.read.parquet(f"{folder}/tiles"),
            tile_rows,
            sample,
            cell_totals,
            tile_map,
        )

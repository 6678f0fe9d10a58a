"""K-d tree partitioning into shards of equal byte size that co-locate rows with similar metadata.

Each node is split at the byte-weighted median of its widest dimension, so a reader filtering on
one language or length range can skip most shards. All nodes of a level are split by the same two
aggregations, using only built-in functions, and only the splits are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from shelfwise.llm.columns import PassthroughRows, named, project
from shelfwise.llm.steps import stored
from shelfwise.operators.numbering import number_within_segments
from shelfwise.session import create_local_frame

# Each dimension is quantized to this many steps, which bounds the exact weighted median's state.
QUANTIZATION_STEPS = 1 << 16
# Limits the size of the tree, which is collected and broadcast.
MAX_SHARDS = 1 << 20

_SPLITS_SCHEMA = "node long, axis int, median int, last_tie int"


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as splits per level. The root is node 1; node n has children 2n and 2n + 1."""

    dimensions: Sequence[str]
    key: Sequence[str]
    ranges: Sequence[tuple[float, float]]
    levels: Sequence[Sequence[tuple[int, int, int, int]]]

    def leaves(self) -> list[int]:
        """Return the leaf node ids, one per shard, from left to right."""
        leaves = [1]
        for level in self.levels:
            split_nodes = {node for node, *_ in level}
            leaves = [
                c
                for n in leaves
                for c in ((2 * n, 2 * n + 1) if n in split_nodes else (n,))
            ]
        return leaves


def _axis_coordinate(df: DataFrame, dimension: str) -> Column:
    """Return a value's numeric coordinate, or null if not finite. Categorical values are hashed."""
    value = named(dimension)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return F.when(F.abs(value.cast("double")) < 1e300, value.cast("double"))


def _point_columns(df: DataFrame, tree: KdTree) -> dict[str, Column]:
    """Build the quantized coordinates ``steps``, the tie-breaker ``tie`` and the root ``node``."""
    steps = []
    for dimension, (low, high) in zip(tree.dimensions, tree.ranges, strict=True):
        normalized = (F.coalesce(_axis_coordinate(df, dimension), F.lit(low)) - low) / (
            high - low or 1.0
        )
        steps.append(
            (
                F.least(F.greatest(normalized, F.lit(0)), F.lit(1))
                * (QUANTIZATION_STEPS - 1)
            ).cast("int")
        )
    tie_breaker = F.xxhash64(*map(named, tree.key))
    return {"steps": F.array(*steps), "tie": tie_breaker, "node": F.lit(1).cast("long")}


def _rank_at_median(depth: int) -> Column:
    """Rank rows tied at the median by hash; rows below it rank first and rows above it rank last."""
    step = F.get("steps", "axis")
    median = F.col("median")
    tie_rank = F.pmod(F.xxhash64("tie", F.lit(depth)), F.lit(QUANTIZATION_STEPS)).cast(
        "int"
    )
    return (
        F.when(step < median, -1)
        .when(step > median, QUANTIZATION_STEPS)
        .otherwise(tie_rank)
    )


def _assign_child_nodes(
    points: DataFrame, splits: Sequence[tuple], depth: int
) -> DataFrame:
    """Assign the points of each node in ``splits`` to its left or right child."""
    splits_df = F.broadcast(
        create_local_frame(points.sparkSession, splits, _SPLITS_SCHEMA)
    )
    child = 2 * F.col("node") + (_rank_at_median(depth) > F.col("last_tie")).cast(
        "long"
    )
    if depth == 0:
        # The root id is a constant, so a join on it would be planned without a join key.
        root_split = dict(
            zip(splits_df.columns[1:], map(F.lit, splits[0][1:]), strict=True)
        )
        return (
            points.withColumns(root_split)
            .withColumn("node", child)
            .select(points.columns)
        )
    joined = points.join(splits_df, "node", "left")
    return joined.withColumn("node", F.coalesce(child, "node")).select(points.columns)


def _find_splits(points: DataFrame, target_bytes: float, depth: int) -> list:
    """Return the split for each node above ``target_bytes``, with its larger child's byte size."""
    # Pre-aggregate in parallel, so computing a median reads at most QUANTIZATION_STEPS bins.
    coordinates = points.select(
        "node", "size", F.posexplode("steps").alias("axis", "step")
    )
    weights = coordinates.groupBy("node", "axis", "step").agg(
        F.sum("size").alias("size")
    )
    axis_stats = weights.groupBy("node", "axis").agg(
        (F.min("step") - F.max("step")).alias("narrowness"),
        F.percentile("step", 0.5, F.col("size")).cast("int").alias("median"),
        F.sum("size").alias("total"),
    )
    widest_axis = F.min(F.struct("narrowness", "axis", "median")).alias("widest")
    nodes = axis_stats.groupBy("node", "total").agg(widest_axis)
    oversized_nodes = nodes.filter(F.col("total") > target_bytes)
    oversized_nodes = oversized_nodes.select("node", "widest.axis", "widest.median")

    # A single source may account for a third of the rows, so rows tied at the median are split too.
    ranked = points.join(F.broadcast(oversized_nodes), "node").withColumn(
        "rank", _rank_at_median(depth)
    )
    bins = ranked.groupBy(*oversized_nodes.columns, "rank").agg(
        F.sum("size").alias("size")
    )
    histograms = bins.groupBy(oversized_nodes.columns).agg(
        F.sort_array(F.collect_list(F.struct("rank", "size"))).alias("bins"),
        F.sum("size").alias("total"),
    )

    def accumulate_bin(acc: Column, next_bin: Column) -> Column:
        """Assign a bin to the left child if its midpoint is in the first half of the node's bytes."""
        running_total = acc["seen"] + next_bin["size"]
        updated = F.struct(
            running_total.alias("seen"),
            running_total.alias("left"),
            next_bin["rank"].alias("last"),
        )
        goes_left = acc["seen"] + running_total <= F.col("total")
        return F.when(goes_left, updated).otherwise(
            acc.withField("seen", running_total)
        )

    initial = F.expr("named_struct('seen', 0L, 'left', 0L, 'last', 0)")
    splits = histograms.filter("size(bins) > 1").withColumn(
        "cut", F.aggregate("bins", initial, accumulate_bin)
    )
    max_child_bytes = F.greatest("cut.left", F.col("total") - F.col("cut.left"))
    return sorted(
        splits.select(*oversized_nodes.columns, "cut.last", max_child_bytes).collect()
    )


def fit_kd_tree(
    df: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    target_bytes: int | None = None,
    max_shards: int = MAX_SHARDS,
    key: Sequence[str] = ("doc_id",),
) -> KdTree:
    """Fit a k-d tree on all rows, splitting until no leaf's total ``size`` exceeds ``target_bytes``.

    ``max_shards``, a power of two, limits the depth; the default target is the total size divided
    by it. Widths are relative to each dimension's full range, and ties go to the earlier dimension.
    Null, NaN and infinite values are treated as the minimum, and null or non-positive sizes as one
    byte. Rows tied at a median are split by a hash of ``key``. Rows with the same ``key`` and
    dimension values stay together; if they, or a single row, exceed the target, so does their leaf.
    """
    if (
        not dimensions
        or not 1 <= max_shards <= MAX_SHARDS
        or max_shards.bit_count() != 1
    ):
        raise ValueError(
            f"give a dimension, and as max_shards a power of two up to {MAX_SHARDS}"
        )
    size = F.greatest(size.cast("long"), F.lit(1))
    bounds = [
        F.array(F.min(coord), F.max(coord))
        for coord in (_axis_coordinate(df, name) for name in dimensions)
    ]
    total_bytes, *bounds = df.agg(F.coalesce(F.sum(size), F.lit(0)), *bounds).first()
    levels: list[list[tuple]] = []
    tree = KdTree(
        dimensions, key, [(low or 0.0, high or 0.0) for low, high in bounds], levels
    )

    target = total_bytes / max_shards if target_bytes is None else target_bytes
    points = stored(project(df, **_point_columns(df, tree), size=size))
    max_leaf_bytes = total_bytes
    while max_leaf_bytes > target and 2 ** len(levels) < max_shards:
        splits = _find_splits(points, target, len(levels))
        if not splits:
            break
        max_leaf_bytes = max(split[-1] for split in splits)
        levels.append([tuple(split[:-1]) for split in splits])
        points = _assign_child_nodes(points, levels[-1], len(levels) - 1)
    return tree


def assign_shards(df: DataFrame, tree: KdTree) -> DataFrame:
    """Add ``shard``, the index of the row's leaf, and ``slot``, its position within that shard.

    Both are zero-based and contiguous. Slots are numbered in parallel and ordered by a hash of the
    tree's key, so each shard has a deterministic pseudo-random order with duplicate rows adjacent.
    Rows not seen during fitting are assigned to the nearest leaf.

    Empty input gives empty output, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    passthrough = PassthroughRows(df, **_point_columns(df, tree))
    points = passthrough.frame
    for depth, splits in enumerate(tree.levels):
        points = _assign_child_nodes(points, splits, depth)
    leaves = tree.leaves()
    if tree.levels:
        shard_lookup = create_local_frame(
            df.sparkSession, enumerate(leaves), "cluster int, node long"
        )
        points = points.join(F.broadcast(shard_lookup), "node")
    else:
        points = points.withColumn("cluster", F.lit(0))
    numbered = number_within_segments(points, "tie", "slot", "slot", len(leaves))
    return passthrough.restore(
        numbered, shard=F.col("cluster"), slot=F.col("slot").cast("long")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to the new directory ``path``, partitioned by shard.

    Each file holds a sorted range of slots, and a large shard is written by several tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)

"""Hard filtering on shopper preferences: count the matching products and find the cheapest.

Each condition is expressed as an upper bound on a product feature. Matches are only counted,
never materialised. A small catalog is broadcast.

For a large catalog, both sides are reduced first: filters are deduplicated, and products that no
filter distinguishes are aggregated into one offer. The offers are partitioned into tiles. Tiles
that match fully are answered from precomputed aggregates, tiles that cannot match are pruned, and
only tiles that partially overlap a filter are scanned.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.arrays import deduplicate_points
from shelfwise.functions.numeric import is_finite
from shelfwise.operators.batches import Rows, as_matrix, with_batch_columns
from shelfwise.operators.sampling import Labelled, lookup_by_cluster
from shelfwise.operators.skew import lookup_join
from shelfwise.operators.tiles import BROADCAST_ROWS, TiledCatalog, fits_broadcast
from shelfwise.session import (
    cached,
    checkpoint_frame,
    run_concurrently,
    repartition_across_cores,
)
from shelfwise.vocabulary import (
    FEATURES,
    MEASURES,
    SCORES,
    SKIN_COLUMNS,
    SKIN_TYPE_LETTERS,
)

# An offer aggregates a group of products: their count, and the price and id of the cheapest.
_OFFER_FIELDS = "n_products bigint, lowest_price double, pdt_id string"
_CHEAPEST_FIRST = [("lowest_price", "ascending"), ("pdt_id", "ascending")]
# Maximum number of rounding thresholds per measure. Values above the last one are left unchanged.
_ROUNDING_STEPS = 1_000
# Number of filters evaluated at a time, which bounds the memory used by their bitmaps.
_SLICE_SIZE = 1_024
# The filter columns applied for each share that ``segment_fit`` reports.
_SHARE_CRITERIA = {
    "skin_share": ("skin_type",),
    "price_share": ("price",),
    "score_share": SCORES,
    "match_share": (*MEASURES, "skin_type"),
}


def _products_to_offers(products: DataFrame) -> DataFrame:
    """Return one offer per product, negating scores so that lower bounds become upper bounds."""
    offers = products.selectExpr(
        *FEATURES, "1L AS n_products", "price AS lowest_price", "pdt_id"
    )
    return offers.withColumns({score: -F.col(score).cast("double") for score in SCORES})


def _offer_aggregates() -> list[Column]:
    cheapest = F.min(F.struct("lowest_price", "pdt_id"))
    fields = (cheapest[name].alias(name) for name in ("lowest_price", "pdt_id"))
    return [F.sum("n_products").alias("n_products"), *fields]


def _request_upper_bounds(requests: DataFrame) -> DataFrame:
    """Convert each request to an upper bound per feature.

    A missing preference is unbounded. A skin indicator may be 1 only if the request allows it.
    """
    unbounded = F.lit(float("inf"))
    skin_type = F.col("skin_type")
    return requests.select(
        "request_id",
        *(
            F.coalesce(-F.col(score).cast("double"), unbounded).alias(score)
            for score in SCORES
        ),
        F.when(is_finite("price"), F.col("price")).otherwise(unbounded).alias("price"),
        *(
            (skin_type.isNull() | (skin_type == letter)).cast("int").alias(column)
            for column, letter in zip(SKIN_COLUMNS, SKIN_TYPE_LETTERS, strict=True)
        ),
    ).distinct()


def _match_offers(
    measures: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of matching offers and the index of the first match for each filter.

    Each filter's matches are held in a bitmap. Bounds have low cardinality, so each distinct value
    is compared only once.
    """
    measures = np.pad(
        measures, [(0, 0), (0, 64 - measures.shape[1] % 64)], constant_values=np.nan
    )
    matches = np.full((upper_bounds.shape[1], measures.shape[1] // 64), ~np.uint64(0))
    for measure, bounds in zip(measures, upper_bounds, strict=True):
        values, inverse = np.unique(bounds, return_inverse=True)
        bitmaps = np.packbits(measure <= values[:, None], axis=1, bitorder="little")
        matches &= bitmaps.view("<u8").take(inverse, 0)
    popcounts = np.bitwise_count(matches)
    word_idx = (popcounts > 0).argmax(1)
    word = matches[np.arange(len(matches)), word_idx]
    return popcounts.sum(1, np.int64), 64 * word_idx + np.bitwise_count(
        ~word & (word - np.uint64(1))
    )


class _OfferIndex:
    """In-memory index of offers that fit in one task, sorted by ascending price.

    Counts are bit-sliced: each skin type has one list of offers per bit of ``n_products``, so a
    weighted sum of popcounts gives the number of products.
    """

    def __init__(self, offers: pa.Table):
        offers = offers.sort_by(_CHEAPEST_FIRST)
        self.cheapest = offers.select(["lowest_price", "pdt_id"]).combine_chunks()
        self.levels = as_matrix(offers, ["price", *SCORES])
        self.lists = []
        for skin_type, name in enumerate(SKIN_COLUMNS):
            sizes = offers["n_products"].to_numpy() * offers[name].to_numpy()
            bit_weights = 2 ** np.arange(int(sizes.max(initial=0)).bit_length())
            self.lists += [
                (skin_type, weight, np.flatnonzero(sizes & weight))
                for weight in bit_weights
            ]

    def match(self, filters: Rows) -> list:
        """Return each filter's matching product count, and the price and id of its cheapest match."""
        distinct, inverse = deduplicate_points(
            as_matrix(filters, ["price", *SCORES, *SKIN_COLUMNS])
        )
        upper_bounds, allowed_types = np.split(distinct, [len(self.levels)])
        counts = np.zeros(distinct.shape[1], np.int64)
        min_rank = np.full(distinct.shape[1], len(self.cheapest))
        for skin_type, weight, offer_idx in self.lists:
            measures = self.levels.take(offer_idx, 1)
            filter_idx = np.flatnonzero(allowed_types[skin_type])
            # Filters are sorted by price, so each chunk can skip offers above its highest bound.
            for chunk in np.split(
                filter_idx, range(_SLICE_SIZE, len(filter_idx), _SLICE_SIZE)
            ):
                n_affordable = np.searchsorted(
                    measures[0], upper_bounds[0, chunk].max(initial=0), "right"
                )
                n_matches, first_match = _match_offers(
                    measures[:, :n_affordable], upper_bounds[:, chunk]
                )
                counts[chunk] += weight * n_matches
                np.minimum.at(
                    min_rank,
                    chunk[n_matches > 0],
                    offer_idx[first_match[n_matches > 0]],
                )
        counts = counts[inverse]
        min_rank = min_rank[inverse]
        return [
            counts,
            *self.cheapest.take(pa.array(min_rank, mask=counts == 0)).columns,
        ]


def _merge_equivalent_offers(offers: DataFrame, filters: DataFrame) -> DataFrame:
    """Round each measure up to the next filter threshold, and aggregate offers with equal features.

    The rounding does not change which filters an offer matches.
    """
    values = filters.unpivot([], list(MEASURES), "measure", "value").distinct()
    rank = F.row_number().over(Window.partitionBy("measure").orderBy("value"))
    lowest = (
        values.withColumn("nth", rank).filter(F.col("nth") <= _ROUNDING_STEPS).collect()
    )
    thresholds = [
        sorted(row.value for row in lowest if row.measure == name) for name in MEASURES
    ]

    def round_up(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.fmax(
                measure, np.append(bounds, np.nan)[np.searchsorted(bounds, measure)]
            )
            for measure, bounds in zip(
                as_matrix(batch, MEASURES), thresholds, strict=True
            )
        ]

    fields = ", ".join(f"{name} double" for name in MEASURES)
    rounded = with_batch_columns(offers, fields, round_up, consumed=MEASURES)
    return rounded.groupBy(*FEATURES).agg(*_offer_aggregates())


def _match_in_tiles(filters: DataFrame, tiles: TiledCatalog) -> DataFrame:
    """Aggregate the matching offers for each of the distinct ``filters``, omitting unmatched ones."""
    tile_map, cells = tiles.map, tiles.map.cells
    price_order = pc.sort_indices(tiles.cell_totals, _CHEAPEST_FIRST).to_numpy()
    cheapest = tiles.cell_totals.select(["lowest_price", "pdt_id"]).take(price_order)
    node_counts = cells.roll_up(tiles.cell_totals["n_products"].to_numpy(), np.add)
    node_min_ranks = cells.roll_up(price_order.argsort(), np.minimum)

    def aggregate_covered_cells(batch: pa.RecordBatch) -> list:
        upper_bounds = as_matrix(batch, FEATURES)
        counts = np.zeros(batch.num_rows, np.int64)
        min_rank = np.full(batch.num_rows, len(cheapest))

        def visit_nodes(filter_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
            overlaps, covered = np.ones((2, len(filter_idx)), bool)
            for low, high, bounds in zip(
                cells.low, cells.high, upper_bounds, strict=True
            ):
                overlaps &= low[node] <= bounds[filter_idx]
                covered &= high[node] <= bounds[filter_idx]
            np.add.at(counts, filter_idx[covered], node_counts[node[covered]])
            np.minimum.at(min_rank, filter_idx[covered], node_min_ranks[node[covered]])
            return overlaps & ~covered

        tiles_to_scan = tile_map.tiles_reached(batch.num_rows, visit_nodes)
        return [
            counts,
            *cheapest.take(pa.array(min_rank, mask=counts == 0)).columns,
            tiles_to_scan,
        ]

    def match_in_tile(tile_probes: pa.Table, offers: pa.Table) -> pa.Table:
        names = ["wish_id", "n_products", "lowest_price", "pdt_id"]
        return pa.table(
            [tile_probes["wish_id"], *_OfferIndex(offers).match(tile_probes)], names
        )

    cell_matches = with_batch_columns(
        filters, f"{_OFFER_FIELDS}, tiles array<int>", aggregate_covered_cells
    )
    cell_matches = checkpoint_frame(
        cell_matches.withColumn("wish_id", F.monotonically_increasing_id())
    )
    probes = cell_matches.select("wish_id", *FEATURES, F.explode("tiles").alias("tile"))
    tile_matches = tiles.visit(
        probes, "wish_id", match_in_tile, f"wish_id bigint, {_OFFER_FIELDS}"
    )
    subtotals = tile_matches.unionByName(
        cell_matches.select(tile_matches.columns)
    ).filter(F.col("n_products") > 0)
    totals = subtotals.groupBy("wish_id").agg(*_offer_aggregates())
    return cell_matches.select("wish_id", *FEATURES).join(totals, "wish_id")


def count_matches(
    requests: DataFrame, products: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Count the matching products for each request, and find the cheapest.

    A product matches if it meets the request's minimum scores, maximum price and skin type.
    """
    upper_bounds = _request_upper_bounds(requests)
    offers = _products_to_offers(products)
    if fits_broadcast(products, broadcast_rows):
        match = _OfferIndex(offers.toArrow()).match
        matched = with_batch_columns(
            repartition_across_cores(upper_bounds, "request_id"), _OFFER_FIELDS, match
        )
    else:
        filters = checkpoint_frame(upper_bounds.select(*FEATURES).distinct())
        with cached(_merge_equivalent_offers(offers, filters)) as merged:
            tiles = TiledCatalog.build(
                merged, FEATURES, 0, broadcast_rows, _offer_aggregates()
            )
        matched = lookup_join(
            upper_bounds, _match_in_tiles(filters, tiles), FEATURES, ["request_id"]
        )
    return matched.selectExpr(
        "request_id",
        "coalesce(n_products, 0) AS n_matches",
        "pdt_id AS cheapest_pdt_id",
    )


def segment_fit(
    requests: DataFrame, products: Labelled, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the share of each request's ``cluster`` matching on skin type, price, scores and all.

    ``requests`` is read once per segment, so it should be checkpointed.
    """
    filter_columns = _SHARE_CRITERIA["match_share"]
    subrequest_structs = (
        F.struct(
            F.expr(f"named_struct('id', request_id, 'share', '{name}') AS request_id"),
            *(
                F.when(F.lit(column in criteria), F.col(column)).alias(column)
                for column in filter_columns
            ),
        )
        for name, criteria in _SHARE_CRITERIA.items()
    )
    subrequests = requests.select("cluster", F.inline(F.array(*subrequest_structs)))

    def count_cluster_matches(cluster: int) -> DataFrame:
        in_cluster = F.col("cluster") == cluster
        cluster_requests = subrequests.filter(in_cluster)
        cluster_products = products.rows.filter(in_cluster)
        return count_matches(cluster_requests, cluster_products, broadcast_rows)

    count_jobs = (
        partial(count_cluster_matches, cluster) for cluster in products.sizes or [0]
    )
    matches = reduce(
        DataFrame.union, run_concurrently(requests.sparkSession, *count_jobs)
    )
    share = F.col("request_id.share")
    counts = matches.groupBy(F.col("request_id.id").alias("id")).agg(
        *(
            F.max(F.when(share == name, F.col("n_matches"))).alias(name)
            for name in _SHARE_CRITERIA
        )
    )
    n_candidates = F.coalesce(lookup_by_cluster(products.sizes), F.lit(0)).cast(
        "bigint"
    )
    return requests.join(counts, F.col("request_id") == F.col("id"), "left").select(
        "request_id",
        "cluster",
        n_candidates.alias("n_candidates"),
        *(F.try_divide(name, n_candidates).alias(name) for name in _SHARE_CRITERIA),
    )

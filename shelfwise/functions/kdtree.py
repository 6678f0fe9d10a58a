"""A k-d tree over a bounded point set: one catalog tile, or the sample used to define the tiles.

Points and queries are matrices of shape (columns, rows). The first ``n_coordinates`` columns are
Euclidean coordinates. Any others are upper-bound constraints: a point is eligible for a query only
if it does not exceed the query's value in any of them.

Traversal is vectorized over queries, using the parallel arrays ``query_ids`` and ``nodes``.
"""

import copy
from collections.abc import Callable

import numpy as np

from shelfwise.functions.arrays import deduplicate_points

LEAF_SIZE = 64
# Squared distances equal to this many decimals are ties, broken by the lowest point index.
DISTANCE_DECIMALS = 9
NO_POINT = -1

# Queries and leaves are processed in batches of this size to bound memory and stay in cache.
_BATCH_SIZE = 2_048
# Coordinates are clipped to this magnitude so that their squares stay finite.
_MAX_MAGNITUDE = 1e100


def _find_balanced_split(values: np.ndarray) -> float:
    """Return the threshold that splits ``values`` most evenly, keeping equal values together."""
    distinct, counts = np.unique(values, return_counts=True)
    split_index = np.abs(2 * counts.cumsum()[:-1] - len(values)).argmin()
    lower, upper = distinct[split_index : split_index + 2].tolist()
    return midpoint if lower <= (midpoint := lower / 2 + upper / 2) < upper else lower


def _min_per_query(
    query_ids: np.ndarray, values: np.ndarray, n_queries: int
) -> np.ndarray:
    min_values = np.full(n_queries, np.inf)
    np.minimum.at(min_values, query_ids, values)
    return min_values


class KdTree:
    """Array-backed k-d tree. The root is 0; a node's children are ``child`` and ``child + 1``."""

    def __init__(self, points: np.ndarray, n_coordinates: int):
        self.n_coordinates = n_coordinates
        ranks = np.array(
            [np.searchsorted(np.sort(row), row) for row in points[n_coordinates:]]
        )
        node_members, splits = [np.arange(points.shape[1])], []
        # Build breadth-first: each split appends two children, which this loop visits later.
        for members in node_members:
            axis = (
                self._split_axis(points, ranks, members)
                if len(members) > LEAF_SIZE
                else None
            )
            if axis is None:
                splits.append((0, 0, 0.0))
                continue
            values = points[axis, members]
            threshold = _find_balanced_split(values)
            splits.append((len(node_members), axis, threshold))
            node_members += [members[values <= threshold], members[values > threshold]]
        self.child, self.axis, self.cut = map(np.array, zip(*splits, strict=True))
        self.leaf = np.cumsum(self.child == 0) - 1
        leaves = [node_members[node] for node in np.flatnonzero(self.child == 0)]
        self.members = np.full((len(leaves), max(1, *map(len, leaves))), NO_POINT)
        for row, members in zip(self.members, leaves, strict=True):
            row[: len(members)] = members
        self.earliest = self.roll_up(self.members[:, 0], np.minimum)
        # Unused leaf slots are padded with NaN, which fails every comparison.
        values = np.pad(points, [(0, 0), (0, 1)], constant_values=np.nan).take(
            self.members, 1
        )
        low = np.fmin.reduce(values, 2)
        high = np.fmax.reduce(values, 2)
        self._set_boxes(low, high)
        # A column that is constant within every leaf, like an indicator, needs one value per leaf.
        self.values = list(values)
        for column in 1 + np.flatnonzero((low == high).all(1)[1:]):
            self.values[column] = low[column, :, None]

    def _split_axis(
        self, points: np.ndarray, ranks: np.ndarray, members: np.ndarray
    ) -> int | None:
        """Pick the highest-variance coordinate, else the constraint whose ranks vary most."""
        for offset, features in (0, points[: self.n_coordinates]), (
            self.n_coordinates,
            ranks,
        ):
            if len(features):
                values = features.take(members, 1)
                varies = np.ptp(values, 1) > 0
                if varies.any():
                    return offset + np.where(varies, values.var(1), -1).argmax()
        return None

    def _set_boxes(self, leaf_low: np.ndarray, leaf_high: np.ndarray) -> None:
        self.low = self.roll_up(leaf_low, np.minimum)
        self.high = self.roll_up(leaf_high, np.maximum)

    def with_leaf_boxes(self, low: np.ndarray, high: np.ndarray) -> "KdTree":
        """Return a routing tree: a copy with no points and the given leaf bounding boxes."""
        routing_tree = copy.copy(self)
        routing_tree.members = routing_tree.values = None
        routing_tree._set_boxes(low, high)
        return routing_tree

    def with_leaf_regions(self) -> "KdTree":
        """Return a routing tree whose boxes cover all space between splits, not just the points."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for node in np.flatnonzero(self.child):
            left, axis = self.child[node], self.axis[node]
            low[:, left : left + 2], high[:, left : left + 2] = (
                low[:, [node]],
                high[:, [node]],
            )
            high[axis, left] = low[axis, left + 1] = self.cut[node]
        return self.with_leaf_boxes(low[:, self.child == 0], high[:, self.child == 0])

    def roll_up(self, leaf_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-leaf values (on the last axis) bottom-up into per-node values."""
        node_values = leaf_values.take(self.leaf, -1)
        levels = [np.flatnonzero(self.child[:1])]
        while len(levels[-1]):
            children = np.concatenate(
                [self.child[levels[-1]], self.child[levels[-1]] + 1]
            )
            levels.append(children[self.child[children] > 0])
        for parents in reversed(levels):
            left = self.child[parents]
            node_values[..., parents] = combine(
                node_values[..., left], node_values[..., left + 1]
            )
        return node_values

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(points.shape[1], int)
        point_ids = np.arange(points.shape[1])
        while (child := self.child[nodes]).any():
            go_right = points[self.axis[nodes], point_ids] > self.cut[nodes]
            nodes = np.where(child > 0, child + go_right, nodes)
        return self.leaf[nodes]

    def reach_leaves(
        self,
        n_queries: int,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) pairs not pruned by ``should_visit``, sorted by query."""
        query_ids = np.arange(n_queries)
        nodes = np.zeros(n_queries, int)
        pair_batches = [np.empty((2, 0), int)]
        while len(query_ids):
            visit_mask = should_visit(query_ids, nodes)
            query_ids = query_ids[visit_mask]
            nodes = nodes[visit_mask]
            is_internal = self.child[nodes] > 0
            pair_batches.append(
                [query_ids[~is_internal], self.leaf[nodes[~is_internal]]]
            )
            query_ids, nodes = self._children(
                query_ids[is_internal], nodes[is_internal]
            )
        pairs = np.concatenate(pair_batches, 1)
        return tuple(pairs[:, pairs[0].argsort(kind="stable")])

    def _children(
        self, query_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(query_ids, 2), np.concatenate(
            [self.child[nodes], self.child[nodes] + 1]
        )

    def gaps(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return squared query-to-box distances, with NaN where a box has no eligible point."""
        sq_dists = np.zeros(len(query_ids))
        for column, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            target = queries[column].take(query_ids)
            if column < self.n_coordinates:
                sq_dists += (
                    target
                    - np.minimum(np.maximum(target, low.take(nodes)), high.take(nodes))
                ) ** 2
            else:
                sq_dists[low.take(nodes) > target] = np.nan
        return sq_dists.round(DISTANCE_DECIMALS)

    def within_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Clip extreme query coordinates. At that magnitude, all points tie anyway."""
        coordinates, upper_bounds = np.split(queries, [self.n_coordinates])
        return np.vstack(
            [coordinates.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), upper_bounds]
        )

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        max_sq_dist: np.ndarray | float = np.inf,
        approx_factor: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest eligible points, in order, and their squared distances.

        Slots with no point within ``max_sq_dist`` are padded with ``NO_POINT`` and that limit. An
        ``approx_factor`` above 1 prunes more boxes; distances are then within that factor of exact.
        """
        limits = np.broadcast_to(max_sq_dist, queries.shape[1])
        queries, inverse = deduplicate_points(
            np.vstack([self.within_bounds(queries), limits])
        )
        sq_dists = queries[-1, :, None].repeat(k, 1)
        neighbors = np.full(sq_dists.shape, NO_POINT)
        for start in range(0, len(neighbors), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            self._search(
                queries[:-1, batch], neighbors[batch], sq_dists[batch], approx_factor
            )
        return neighbors[inverse], sq_dists[inverse]

    def _search(
        self,
        queries: np.ndarray,
        neighbors: np.ndarray,
        sq_dists: np.ndarray,
        approx_factor: float,
    ) -> None:
        """Run a best-first search until no remaining node can improve a query's top k."""
        query_ids = np.arange(len(neighbors))
        nodes = np.zeros(len(neighbors), int)
        box_dists = self.gaps(queries, query_ids, nodes)
        while len(query_ids):
            is_full = neighbors[:, -1] != NO_POINT
            radius = sq_dists[:, -1].round(DISTANCE_DECIMALS)
            # Approximate search never prunes a box that could contain the nearest neighbor.
            approx_radius = np.maximum(
                radius / approx_factor**2, sq_dists[:, 0].round(DISTANCE_DECIMALS)
            )
            prune_radius = np.where(is_full, approx_radius, radius)[query_ids]
            wins_tie = ~is_full[query_ids] | (
                self.earliest[nodes] < neighbors[query_ids, -1]
            )
            can_improve = (box_dists < prune_radius) | (
                (box_dists == prune_radius) & wins_tie
            )
            query_ids = query_ids[can_improve]
            nodes = nodes[can_improve]
            box_dists = box_dists[can_improve]
            # Among equidistant boxes, visit only the one with the lowest point index, to avoid
            # scanning large groups of near-duplicates that all tie.
            min_dists = _min_per_query(query_ids, box_dists, len(neighbors))
            priority = np.where(
                box_dists == min_dists[query_ids], self.earliest[nodes], np.inf
            )
            visit_mask = (
                priority
                == _min_per_query(query_ids, priority, len(neighbors))[query_ids]
            )
            visit_mask |= (
                box_dists < np.where(is_full, (min_dists + radius) / 2, 0)[query_ids]
            )
            is_internal = self.child[nodes] > 0
            scan_indices = np.flatnonzero(visit_mask & ~is_internal)
            for start in range(0, len(scan_indices), _BATCH_SIZE):
                batch = scan_indices[start : start + _BATCH_SIZE]
                self._scan(
                    queries,
                    query_ids[batch],
                    self.leaf[nodes[batch]],
                    neighbors,
                    sq_dists,
                )
            next_query_ids, next_nodes = self._children(
                query_ids[visit_mask & is_internal], nodes[visit_mask & is_internal]
            )
            query_ids = np.concatenate([query_ids[~visit_mask], next_query_ids])
            nodes = np.concatenate([nodes[~visit_mask], next_nodes])
            box_dists = np.concatenate(
                [box_dists[~visit_mask], self.gaps(queries, next_query_ids, next_nodes)]
            )

    def _scan(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        leaf_ids: np.ndarray,
        neighbors: np.ndarray,
        sq_dists: np.ndarray,
    ) -> None:
        """Merge each leaf's points into the corresponding query's top k, in place."""
        k = neighbors.shape[1]
        leaf_sq_dists = np.zeros((len(query_ids), self.members.shape[1]))
        for column, values in enumerate(self.values):
            diff = values.take(leaf_ids, 0)
            diff -= queries[column].take(query_ids)[:, None]
            if column < self.n_coordinates:
                leaf_sq_dists += np.square(diff, out=diff)
            elif (exceeds_bound := diff > 0).any():
                leaf_sq_dists += np.where(exceeds_bound, np.nan, 0)
        rounded = leaf_sq_dists.round(DISTANCE_DECIMALS)
        is_candidate = rounded <= sq_dists[query_ids, -1:].round(DISTANCE_DECIMALS)
        if (exceeds_k := is_candidate.sum(1) > k).any():
            is_candidate[exceeds_k] = (
                rounded[exceeds_k] <= np.sort(rounded[exceeds_k])[:, k - 1 : k]
            )
        pair_ids, slots = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        affected_queries = np.unique(query_ids[pair_ids])
        merged_query_ids = np.concatenate(
            [affected_queries.repeat(k), query_ids[pair_ids]]
        )
        point_ids = np.concatenate(
            [
                neighbors[affected_queries].ravel(),
                self.members[leaf_ids[pair_ids], slots],
            ]
        )
        distances = np.concatenate(
            [sq_dists[affected_queries].ravel(), leaf_sq_dists[pair_ids, slots]]
        )
        # As an unsigned integer, NO_POINT sorts after every valid point index.
        order = np.lexsort(
            (
                point_ids.view(np.uint64),
                distances.round(DISTANCE_DECIMALS),
                merged_query_ids,
            )
        )
        top_k = order[
            np.searchsorted(merged_query_ids[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        neighbors[affected_queries], sq_dists[affected_queries] = (
            point_ids[top_k],
            distances[top_k],
        )

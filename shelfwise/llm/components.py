"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.steps import stored
from shelfwise.operators.skew import lookup_join


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch so that its nodes point to the minimum node of their local component."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "lower": nodes[roots[is_non_root]]}
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given edges (``a``, ``b``).

    The minimum nodes themselves are omitted. After a per-batch contraction, small-star and
    large-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes
    roughly log(diameter) iterations. A node's neighbours are only ever aggregated to a minimum or
    matched in a salted join, and every iteration is materialized.
    """
    edges = stored(
        links.select("a", "b")
        .mapInArrow(_contract_to_stars, "node long, lower long")
        .distinct()
    )
    while True:
        endpoints = edges.union(edges.select("lower", F.lit(None)))
        neighbourhoods = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), F.count("*").alias("degree")
        )
        parents = stored(neighbourhoods.filter("parent IS NOT NULL"))
        if not parents.filter("degree > 1").count():
            return parents.select("node", F.col("parent").alias("component"))
        parents = parents.drop("degree").hint("merge")
        # Small-star: link each node and its lower neighbours to the minimum of those neighbours.
        # Large-star: repoint each edge to the parent of its lower endpoint.
        source_node = F.when(
            F.col("lower") == F.col("parent"), F.col("node")
        ).otherwise(F.col("lower"))
        small_star_edges = lookup_join(
            edges, parents, ["node"], ["lower"], "inner"
        ).select(source_node.alias("higher"), F.col("parent").alias("node"))
        large_star_edges = lookup_join(
            stored(small_star_edges), parents, ["node"], ["higher"]
        ).select(
            F.col("higher").alias("node"), F.coalesce("parent", "node").alias("lower")
        )
        edges = stored(large_star_edges.distinct())

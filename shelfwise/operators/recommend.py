"""Recommend a product from each request's predicted segment.

Joining requests to products on the segment would be a many-to-many join on only five keys.
Instead, both products and requests are assigned slot numbers within their segment, which gives an
evenly distributed equi-join on segment and slot.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import seeded_hash
from shelfwise.operators.numbering import number_within_segments
from shelfwise.operators.sampling import Labelled, lookup_by_cluster
from shelfwise.session import create_local_frame

# Products in segments smaller than this are replicated across several slots to avoid hot keys.
MIN_SLOTS = 4_096
MAX_BROADCAST_SLOTS = 500_000


@dataclass(frozen=True)
class ProductSlots:
    """Slot-to-product lookup in which all products of a segment have the same number of slots."""

    slots: DataFrame
    n_slots: dict[int, int]
    seed: int

    @classmethod
    def fill(cls, products: Labelled, seed: int) -> "ProductSlots":
        """Assign products to their segment's slots in a seeded random order."""
        n_slots = {
            c: size * math.ceil(MIN_SLOTS / size) for c, size in products.sizes.items()
        }
        members = products.rows.select("cluster", "pdt_id")
        size, slot_count = (
            lookup_by_cluster(values).cast("bigint")
            for values in (products.sizes, n_slots)
        )
        slots = number_within_segments(
            members, "pdt_id", f"slots {seed}", "nth"
        ).select(
            "cluster",
            F.explode(F.sequence("nth", slot_count - 1, size)).alias("slot"),
            "pdt_id",
        )
        return cls(slots, n_slots, seed)

    def draw(self, requests: DataFrame) -> DataFrame:
        """Add a ``pdt_id`` sampled uniformly from each request's ``cluster``.

        Sampling depends only on the seed and the request ID, so retries give the same result.
        """
        return self._look_up(requests, self._drawn_number())

    def for_batch(self, requests: DataFrame, n_requests: int) -> "ProductSlots":
        """Prune to the slots that a small batch can sample; keep all slots for a large batch.

        This avoids shuffling the whole catalog for a small batch.
        """
        if n_requests * len(self.n_slots) > MAX_BROADCAST_SLOTS:
            return self
        segments = F.explode(F.lit(list(self.n_slots)).cast("array<int>"))
        slot = F.pmod(self._drawn_number(), lookup_by_cluster(self.n_slots)).alias(
            "slot"
        )
        slot_keys = requests.withColumn("cluster", segments).select("cluster", slot)
        pruned_slots = self.slots.join(
            F.broadcast(slot_keys), slot_keys.columns, "left_semi"
        )
        return ProductSlots(pruned_slots, self.n_slots, self.seed)

    def _drawn_number(self) -> Column:
        return seeded_hash(f"draw {self.seed}", "request_id")

    def deal(self, requests: DataFrame) -> DataFrame:
        """Add a ``pdt_id`` by assigning each cluster's requests to its products round-robin."""
        numbered = number_within_segments(
            requests, "request_id", f"deal {self.seed}", "turn"
        )
        return self._look_up(numbered, F.col("turn")).drop("turn")

    def _look_up(self, requests: DataFrame, index: Column) -> DataFrame:
        with_slot = requests.withColumn(
            "slot", F.pmod(index, lookup_by_cluster(self.n_slots))
        )
        joined = with_slot.join(self.slots, ["cluster", "slot"], "left")
        return joined.select(*requests.columns, "pdt_id")


def _random_product_id(seed: int | str) -> Column:
    """Return an aggregate that samples one ``pdt_id`` uniformly and allows map-side combining."""
    return F.min(F.struct(seeded_hash(f"pick {seed}", "pdt_id"), "pdt_id"))["pdt_id"]


def pick_per_segment(products: DataFrame, seed: int) -> DataFrame:
    """Sample one product uniformly per segment and report the segment size as ``n_candidates``."""
    return products.groupBy("cluster").agg(
        _random_product_id(seed).alias("pdt_id"), F.count("*").alias("n_candidates")
    )


def segment_candidates(products: DataFrame, cluster: int, seed: int | str) -> DataFrame:
    """Return a segment's products, flagging one uniformly sampled product as ``recommended``."""
    candidates = products.filter(F.col("cluster") == cluster).select(
        "pdt_id", "cluster"
    )
    recommended_id = candidates.agg(_random_product_id(seed)).scalar()
    return candidates.withColumn("recommended", F.col("pdt_id") == recommended_id)


def demand_and_supply(requests: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Compare each segment's product count with its request and distinct shopper counts."""
    supply = create_local_frame(
        requests.sparkSession, sizes.items(), "cluster int, n_products bigint"
    )
    demand = requests.groupBy("cluster").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("shopper_id").alias("n_shoppers"),
    )
    joined = supply.join(demand, "cluster", "left").fillna(0)
    return joined.withColumn(
        "requests_per_product", F.col("n_requests") / F.col("n_products")
    )

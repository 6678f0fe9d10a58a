"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Candidate pairs share a prefix shingle when shingles are ordered rarest first. They must also share
one under each of the other orderings (Rong et al., 2013) before their texts are fetched and compared.

A group of a million near-duplicates has half a trillion similar pairs, so the join runs in two
passes. The first compares each text only with the most central text containing each of its prefix
shingles, which connects most groups at linear cost. The second compares all candidates that are
still in different groups. The grouping is exact: every similar pair ends up in the same group.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    DOC_KEY,
    NULL_ID,
    PassthroughRows,
    doc_key,
    project,
    text_or_empty,
)
from shelfwise.llm.components import connected_components
from shelfwise.llm.per_text import with_computed_columns
from shelfwise.llm.shingles import (
    BLOCK_BYTES,
    PARITY_BITS,
    SimilarityConfig,
    build_prefix_sets,
    text_digest,
)
from shelfwise.llm.steps import MAX_BROADCAST_ROWS, broadcast_if_small, stored
from shelfwise.operators.skew import SALT_COLUMN, lookup_join, salt_both_sides

# Per-row shuffle overhead in bytes, excluding the text.
_ROW_BYTES = 32


@dataclass(frozen=True)
class JaccardJoinResult:
    """Groups of similar documents and the verified pairs that connect them.

    ``members`` has one row per document: its key (``doc``, which is the id, and ``tag``),
    ``n_rows``, ``n_shingles``, and ``leader``, the minimum document key in its group. ``links`` has
    the verified pairs of distinct texts: ``doc_a`` and ``doc_b``, the minimum id for each text, and
    ``jaccard``. The links span each group, but include every similar pair only with ``all_links``.
    """

    members: DataFrame
    links: DataFrame


def _deduplicate_skewed_texts(
    texts: DataFrame, text_stats: DataFrame, n_bytes: int
) -> DataFrame:
    """Deduplicate only those texts whose duplicates would skew the block they are assigned to."""
    # At most MAX_BROADCAST_ROWS texts can exceed this share of the bytes, which bounds the broadcast.
    max_duplicate_bytes = max(BLOCK_BYTES // 128, n_bytes // MAX_BROADCAST_ROWS)
    skewed_hashes = text_stats.filter(
        (F.col("n_rows") - 1) * F.col("n_bytes") > max_duplicate_bytes
    ).select("hash")
    if not skewed_hashes.count():
        return texts
    is_skewed = F.xxhash64("text") == F.col("hash")
    unskewed_texts = texts.join(F.broadcast(skewed_hashes), is_skewed, "left_anti")
    return unskewed_texts.union(
        texts.join(F.broadcast(skewed_hashes), is_skewed, "left_semi").distinct()
    )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return a row per ``node`` and prefix ``shingle``, with position ``at`` and ``previous`` shingle."""
    exploded = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.select(
        "shingle",
        (F.col("n_unique") + F.col("place")).alias("at"),
        F.col("n_shingles").alias("size"),
        "node",
        F.get("prefix", F.col("place") - 1).alias("previous"),
        "parities",
    )


def _passes_positional_filter(
    posting: Column, other: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two sets can reach the threshold if this is their first shared shingle."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_overlap = F.least(posting["size"] - posting["at"], other["size"] - other["at"])
    return (
        max_overlap * (numerator + denominator)
        >= (posting["size"] + other["size"]) * numerator
    )


def _passes_bitmap_filter(
    posting: Column, other: Column, similarity: SimilarityConfig
) -> Column:
    """Check the Hamming distance bound on two sets' parity bitmaps (Sandes et al., 2020).

    This prevents a text just below the threshold for a large group from being paired with all of
    its members.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    xor_words = (
        posting["parities"][i].bitwiseXOR(other["parities"][i])
        for i in range(PARITY_BITS // 64)
    )
    hamming_distance = sum(map(F.bit_count, xor_words)).cast("long")
    scaled_max_distance = (posting["size"] + other["size"]) * (denominator - numerator)
    return hamming_distance * (denominator + numerator) <= scaled_max_distance


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    node_cols = ("one.node", "other.node")
    return candidates.select(
        F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b")
    ).distinct()


def _get_star_candidates(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node in a shingle's posting list with the one that has the fewest rarer shingles."""
    posting_structs = postings.select(
        "shingle", F.struct("at", "node", "size").alias("one")
    )
    centres = posting_structs.groupBy("shingle").agg(
        F.min("one").alias("other"), F.count("*").alias("n")
    )
    centres = stored(centres.filter("n > 1").drop("n")).hint("merge")
    candidates = lookup_join(
        posting_structs, centres, ["shingle"], ["one.node"], "inner"
    )
    passes_filter = _passes_positional_filter(F.col("one"), F.col("other"), similarity)
    return _distinct_pairs(
        candidates.filter((F.col("one.node") != F.col("other.node")) & passes_filter)
    )


def _get_cross_group_candidates(
    postings: DataFrame, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs whose nodes are in different ``groups``.

    The group with the most postings for a shingle is never self-joined on that shingle.
    """
    labelled_postings = postings.join(groups.hint("merge"), "node", "left")
    labelled_postings = stored(
        labelled_postings.withColumn("component", F.coalesce("component", "node"))
    )
    posting_counts = labelled_postings.groupBy("shingle", "component").count()
    shared_shingles = posting_counts.groupBy("shingle").agg(
        F.max_by("component", "count").alias("largest"), F.count("*").alias("n")
    )
    shared_shingles = stored(shared_shingles.filter("n > 1").drop("n")).hint("merge")
    shared_postings = stored(
        lookup_join(
            labelled_postings, shared_shingles, ["shingle"], ["node"], "inner"
        ).select(
            "shingle",
            (F.col("component") == F.col("largest")).alias("in_largest"),
            F.struct("size", "node", "at", "component", "previous", "parities").alias(
                "one"
            ),
        )
    )
    posting, other = F.col("one"), F.col("other")
    join_flags = F.when(F.col("in_largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    larger = shared_postings.select(
        "shingle", F.explode(join_flags).alias("in_largest"), "one"
    )
    # The smaller set of a pair must pass the positional filter even against a set of its own size.
    smaller = shared_postings.filter(
        _passes_positional_filter(posting, posting, similarity)
    ).withColumnRenamed("one", "other")
    larger, smaller = salt_both_sides(larger, smaller, ["shingle", "in_largest"])
    shares_previous_shingle = F.coalesce(
        posting["previous"] == other["previous"], F.lit(False)
    )
    return _distinct_pairs(
        larger.join(
            smaller.hint("merge"), ["shingle", "in_largest", SALT_COLUMN]
        ).filter(
            (posting["component"] != other["component"])
            & ~shares_previous_shingle
            & _passes_positional_filter(posting, other, similarity)
            & (posting > other)
            & _passes_bitmap_filter(posting, other, similarity)
        )
    )


def _join_node_column(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto the materialized ``pairs`` as ``of_a`` and ``of_b``."""
    for endpoint, other_endpoint in ("ab", "ba"):
        values = nodes.select(
            F.col("node").alias(endpoint), F.col(column).alias(f"of_{endpoint}")
        )
        pairs = lookup_join(pairs, values.hint("merge"), [endpoint], [other_endpoint])
    return pairs


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the materialized ``pairs`` by the other orderings' prefixes, then by exact Jaccard."""
    prefixes_overlap = F.zip_with(
        "of_a", "of_b", lambda a, b: F.size(F.array_intersect(a, b)) > 0
    )
    filtered = _join_node_column(pairs, sets, "other_prefixes").filter(
        ~F.array_contains(prefixes_overlap, False)
    )

    def count_intersection_and_union(texts: np.ndarray) -> tuple[int, int]:
        shingles_a, shingles_b = map(similarity.shingles, texts)
        n_shared = len(np.intersect1d(shingles_a, shingles_b, assume_unique=True))
        return n_shared, len(shingles_a) + len(shingles_b) - n_shared

    texts = _join_node_column(stored(filtered.select("a", "b")), sets, "text")
    overlaps = with_computed_columns(
        texts,
        F.array("of_a", "of_b"),
        "n_shared long, n_all long",
        count_intersection_and_union,
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    similar_pairs = overlaps.filter(
        F.col("n_shared") * denominator >= F.col("n_all") * numerator
    )
    return stored(
        similar_pairs.select(
            "a", "b", (F.col("n_shared") / F.col("n_all")).alias("jaccard")
        )
    )


def _build_links_and_groups(
    sets: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> tuple[DataFrame, DataFrame]:
    postings = _build_prefix_postings(sets)
    if all_links:
        singletons = sets.select("node", F.col("node").alias("component"))
        links = _verified(
            stored(_get_cross_group_candidates(postings, singletons, similarity)),
            sets,
            similarity,
        )
        return links, connected_components(links)
    links = _verified(
        stored(_get_star_candidates(postings, similarity)), sets, similarity
    )
    groups = connected_components(links)
    candidates = stored(_get_cross_group_candidates(postings, groups, similarity))
    if (
        candidates.count()
        and (cross_links := _verified(candidates, sets, similarity)).count()
    ):
        star_edges = groups.toDF("a", "b")
        return links.union(cross_links), connected_components(
            star_edges.union(cross_links.select("a", "b"))
        )
    return links, groups


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    all_links: bool = False,
) -> JaccardJoinResult:
    """Group documents that are connected by a Jaccard similarity at or above the threshold.

    Texts are split on ASCII whitespace with ASCII letters lowercased, and shingles are compared by
    64-bit hash. A text shorter than the shingle size forms a single shingle. A text that is null or
    has no words has no shingles and is never linked, even to its exact duplicates.

    ``all_links`` produces the same groups, at a cost that is quadratic in group size.
    """
    keyed_texts = project(
        docs, **doc_key(id_col, text_col), text=text_or_empty(text_col).cast("binary")
    )
    metadata_cols = {
        "digest": text_digest(F.col("text")),
        "hash": F.xxhash64("text"),
        "n_bytes": F.length("text").cast("long") + _ROW_BYTES,
    }
    documents = (
        keyed_texts.withColumns(metadata_cols)
        .groupBy(*DOC_KEY, *metadata_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    documents = stored(documents)
    key_struct = F.struct(*DOC_KEY)
    text_stats = stored(
        documents.groupBy(*metadata_cols).agg(
            F.min(key_struct).alias("first"), F.sum("n_rows").alias("n_rows")
        )
    )
    distinct_bytes, total_bytes = text_stats.agg(
        F.sum("n_bytes"), F.sum(F.expr("n_bytes * n_rows"))
    ).first()

    texts = _deduplicate_skewed_texts(
        keyed_texts.select("text"), text_stats, total_bytes or 0
    )
    sets = build_prefix_sets(texts, distinct_bytes or 0, similarity)
    # Materialize to keep the generated node ids stable, since they identify the texts from here on.
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()))
    links, groups = _build_links_and_groups(
        sets.filter("prefix IS NOT NULL"), similarity, all_links
    )

    nodes = stored(
        text_stats.join(
            sets.select("digest", "node", "n_shingles").hint("merge"), "digest"
        )
        .join(groups.hint("merge"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("digest", "node", "n_shingles", "first", "component")
    )
    leaders = stored(nodes.groupBy("component").agg(F.min("first").alias("leader")))
    nodes_with_leader = lookup_join(
        nodes, leaders.hint("merge"), ["component"], ["node"]
    )
    members = lookup_join(
        documents, nodes_with_leader.hint("merge"), ["digest"], DOC_KEY
    )
    leader = F.when(F.col("n_shingles") > 0, F.col("leader")).otherwise(key_struct)
    for endpoint in "ab":
        ids = nodes.select(
            F.col("node").alias(endpoint),
            _restore_doc_id(F.col("first")).alias(f"doc_{endpoint}"),
        )
        links = links.join(ids.hint("merge"), endpoint)
    return JaccardJoinResult(
        members.select(*DOC_KEY, "n_rows", "n_shingles", leader.alias("leader")),
        links.select("doc_a", "doc_b", "jaccard"),
    )


def _restore_doc_id(name: Column) -> Column:
    return F.nullif(name["doc"], F.lit(NULL_ID))


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the row's ``jaccard_join`` group.

    Rows with a null id are linked like any other; ``component_id`` is null if every id in the group
    is null. Different texts that share an id are treated as separate documents.

    Duplicate rows get identical results, empty input gives empty output, and input columns named
    like the added ones are overwritten.
    """
    members = jaccard_join(docs, similarity, id_col, text_col).members
    passthrough = PassthroughRows(docs, **doc_key(id_col, text_col))
    return passthrough.restore(
        passthrough.frame.join(members.hint("merge"), DOC_KEY, "left"),
        n_shingles=F.col("n_shingles"),
        component_id=_restore_doc_id(F.col("leader")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each ``jaccard_join`` group, keeping the row with the minimum id (nulls last).

    Ties are broken by a hash of the text, then of the whole row. Rows without words are always kept.
    """
    members = jaccard_join(docs, similarity, id_col, text_col).members
    is_leader = F.struct(*DOC_KEY) == F.col("leader")
    duplicates = members.filter(
        (F.col("n_shingles") > 0) & (~is_leader | (F.col("n_rows") > 1))
    )
    duplicates = stored(duplicates.select(*DOC_KEY, is_leader.alias("leads")))
    passthrough = PassthroughRows(docs, **doc_key(id_col, text_col))
    deduplicated = passthrough.frame.join(
        broadcast_if_small(duplicates), DOC_KEY, "left_anti"
    )
    duplicate_leaders = duplicates.filter("leads")
    if duplicate_leaders.count():
        leader_rows = passthrough.frame.join(
            broadcast_if_small(duplicate_leaders), DOC_KEY, "left_semi"
        )
        row = F.struct(*leader_rows.columns)
        selected_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
        deduplicated = deduplicated.unionByName(
            leader_rows.groupBy(DOC_KEY).agg(selected_row).select("row.*")
        )
    return passthrough.restore(deduplicated)

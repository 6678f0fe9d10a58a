"""Detect benchmark contamination in a corpus using a positional inverted index.

The index stores a posting (term, document, position) for each word. Benchmark items are searched
with a sliding window. The posting lists of a window's two rarest terms are shifted by their offsets
and intersected, the few remaining start positions are intersected with the third list, and only
then are the long posting lists of common words checked. Only built-in Spark functions are used.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Words are compared by 64-bit hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    DOC_KEY,
    PassthroughRows,
    with_materialized_columns,
    doc_key,
    lower_ascii,
    project,
    text_or_empty,
)
from shelfwise.llm.steps import (
    broadcast_if_small,
    is_broadcastable,
    join_skewed,
    stored,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.session import resolve_output_dir

WINDOW_WORDS = 10
POSTINGS_SCHEMA = "term long, doc long, tag long, at int"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Posting lists are joined in blocks of 2**_BLOCK_BITS positions to keep long texts linear in cost.
_BLOCK_BITS = 6
# An empty word is indexed after the last word of every text, so its position is the word count.
_END_SENTINEL = ""


def _split_words(text_col: str) -> Column:
    return F.array_remove(
        F.split(lower_ascii(text_or_empty(text_col)), _SEPARATORS), ""
    )


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read the postings that ``build_index`` wrote to ``index_dir``."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(index_dir)


def build_index(
    docs: DataFrame,
    index_dir: str | None = None,
    items: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Index each document's full text, write the postings to ``index_dir`` and return them.

    ``index_dir`` must not exist yet and defaults to a subdirectory of the shared directory. If
    ``items`` is given, words that appear in no item may be omitted, so the index is only valid for
    those items. Each task indexes the documents it reads, so postings are not shuffled and no term
    is ever collected into a single partition.
    """
    words = F.array_append(_split_words(text_col), _END_SENTINEL)
    postings = (
        project(docs, **doc_key(id_col, text_col), words=words)
        .select(*DOC_KEY, F.posexplode_outer("words").alias("at", "word"))
        .select(F.xxhash64("word").alias("term"), *DOC_KEY, "at")
    )
    if items is not None:
        item_words = items.select(F.explode(_split_words("text")).alias("word"))
        terms = stored(item_words.select(F.xxhash64("word").alias("term")).distinct())
        if is_broadcastable(terms):
            sentinel_term = docs.sparkSession.range(1).select(
                F.xxhash64(F.lit(_END_SENTINEL))
            )
            postings = postings.join(
                F.broadcast(terms.union(sentinel_term)), "term", "left_semi"
            )
    index_dir = resolve_output_dir(docs.sparkSession, index_dir)
    postings.write.parquet(index_dir)
    return read_index(docs.sparkSession, index_dir)


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each item's sliding windows as ``item_id``, ``terms`` and their hash ``window``."""
    word_hashes = F.transform(_split_words("text"), lambda word: F.xxhash64(word))
    tokenized = with_materialized_columns(
        items.select("item_id", "text"), words=word_hashes
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    exploded = tokenized.select("item_id", F.explode(windows).alias("terms"))
    return exploded.withColumn("window", F.xxhash64("terms")).distinct()


def _rank_window_terms(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's ``term`` and ``offset`` with a ``rank`` by ascending corpus frequency.

    Windows with a word that is missing from the corpus cannot match and are dropped.
    """
    window_terms = windows.dropDuplicates(["window"]).select(
        "window",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    terms_with_counts = join_skewed(
        window_terms, stored(index.groupBy("term").count()), ["term"]
    )
    window_spec = Window.partitionBy("window")
    ranked = terms_with_counts.withColumns(
        {
            "rank": F.row_number().over(window_spec.orderBy("count", "offset")),
            "n_known": F.count("*").over(window_spec),
        }
    )
    return ranked.filter("n_known = length").drop("count", "n_known")


def _proximity_join(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each probe to the postings of its ``term`` within ``slop`` words of ``expected``."""
    posting_structs = postings.select(F.struct("*").alias("posting"))
    key_conditions = [
        F.col(name) == F.col("posting")[name] for name in (*DOC_KEY, "term", "block")
    ]
    is_within_slop = F.abs(F.col("posting.at") - F.col("expected")) <= slop
    return probes.join(
        posting_structs.hint("merge"), [*key_conditions, is_within_slop], how
    )


def _explode_blocks(probes: DataFrame, slop: int) -> DataFrame:
    """Explode each probe into one row per ``block`` within ``slop`` words of ``expected``."""
    bounds = (
        F.shiftright(F.col("expected") + shift, _BLOCK_BITS) for shift in (-slop, slop)
    )
    return probes.withColumn("block", F.explode(F.sequence(*bounds)))


def _get_term_postings(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the postings for ``query_terms``, each with its position ``block``."""
    postings = join_skewed(
        index, stored(query_terms.select("term").distinct()), ["term"], "left_semi"
    )
    return postings.withColumn("block", F.shiftright("at", _BLOCK_BITS))


def _find_candidate_starts(
    index: DataFrame, window_terms: DataFrame, slop: int
) -> DataFrame:
    """Find each ``start`` position where a document matches a ``window``'s two rarest terms."""
    term_offset = F.struct("term", "offset")
    rarest = F.min_by(term_offset, "rank")
    second_rarest = F.max_by(term_offset, "rank")
    pairs = (
        window_terms.filter("rank <= 2")
        .groupBy("window")
        .agg(
            rarest["term"].alias("rarest"),
            second_rarest["term"].alias("term"),
            (second_rarest["offset"] - rarest["offset"]).alias("distance"),
            rarest["offset"].alias("offset"),
        )
    )
    # Overlapping windows usually share a pair, so deduplicate to intersect its posting lists once.
    pair_key = ["rarest", "term", "distance"]
    distinct_pairs = stored(pairs.select(pair_key).distinct())
    rarest_postings = join_skewed(
        index.withColumnRenamed("term", "rarest"), distinct_pairs, ["rarest"]
    )
    probes = rarest_postings.select(
        *DOC_KEY, *pair_key, (F.col("at") + F.col("distance")).alias("expected")
    )
    matches = _proximity_join(
        _explode_blocks(probes, slop),
        _get_term_postings(index, distinct_pairs),
        slop,
        "left_semi",
    )
    start = F.col("expected") - F.col("distance") - F.col("offset")
    return join_skewed(matches, stored(pairs), pair_key).select(
        "window", *DOC_KEY, start.alias("start")
    )


def _look_up(
    index: DataFrame, starts: DataFrame, window_terms: DataFrame, slop: int
) -> DataFrame:
    """Join ``starts`` to the postings that match ``window_terms``, adding each position as ``at``."""
    probes = join_skewed(starts, window_terms, ["window"])
    probes = _explode_blocks(
        probes.withColumn("expected", F.col("start") + F.col("offset")), slop
    )
    postings = _get_term_postings(index, window_terms)
    region = F.xxhash64(*DOC_KEY, "block")
    regions = stored(probes.select(region.alias("region")).distinct())
    if is_broadcastable(regions):
        postings = postings.join(
            F.broadcast(regions), region == F.col("region"), "left_semi"
        )
    return _proximity_join(probes, postings, slop, "inner").withColumn(
        "at", F.col("posting.at")
    )


def _find_window_matches(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Find each match of a ``window``, with its ``first_word``, ``last_word`` and ``n_gaps``."""
    window_terms = stored(_rank_window_terms(index, windows))
    starts = stored(_find_candidate_starts(index, window_terms, slop))
    third_rarest = window_terms.filter("rank = least(3, length)")
    starts = stored(
        _look_up(index, starts, third_rarest, slop).select(starts.columns).distinct()
    )
    positions = F.sort_array(F.collect_list(F.struct("at", "offset"))).alias("places")
    candidates = (
        _look_up(index, starts, window_terms, slop)
        .groupBy(*starts.columns, "length")
        .agg(positions)
    )

    def extend_match(acc: Column, position: Column) -> Column:
        is_next = (position["offset"] == acc["offset"] + 1) & (
            position["at"] > acc["at"]
        )
        return F.when(is_next, position).otherwise(acc)

    # From each posting of the first word, greedily take the nearest posting of each following word.
    matches = (
        candidates.filter("size(places) >= length")
        .withColumn(
            "first",
            F.explode(F.filter("places", lambda position: position["offset"] == 0)),
        )
        .withColumn("last", F.aggregate("places", "first", extend_match))
        .withColumn(
            "n_gaps", F.col("last.at") - F.col("first.at") + 1 - F.col("length")
        )
        .filter(
            (F.col("last.offset") == F.col("length") - 1) & (F.col("n_gaps") <= slop)
        )
    )
    return matches.groupBy(
        "window", *DOC_KEY, F.col("first.at").alias("first_word")
    ).agg(F.min("last.at").alias("last_word"), F.min("n_gaps").alias("n_gaps"))


def find_matches(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Find all matches of the windows of ``items`` (``item_id``, ``text``) in the index.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. Items without
    words have no windows. A window matches where its words appear in order with at most ``slop``
    intervening words in total.

    Returns the document key (``doc``, which is the id, and ``tag``), ``item_id``, the zero-based
    positions ``first_word`` and ``last_word``, and ``n_gaps``: 0 for an exact phrase match, or the
    number of intervening words for a proximity match. Only a window's shortest match is returned
    for each ``first_word``.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop must not be negative")
    windows = stored(_build_item_windows(items, window_words))
    matches = stored(_find_window_matches(index, windows, slop))
    window_items = windows.select("window", "item_id").hint("merge")
    return lookup_join(
        matches, window_items, ["window"], [*DOC_KEY, "first_word"]
    ).select(*DOC_KEY, "item_id", "first_word", "last_word", "n_gaps")


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate ``find_matches`` per document, optionally reusing an ``index`` built from ``docs``.

    Adds ``n_words``; ``n_hit``, the number of words covered by an exact match; ``item_ids``, the
    sorted ids of items with an exact match; and ``near_item_ids``, those with only proximity
    matches. A null text has no words. Items with the same id count once. An item with a null id
    contributes to ``n_hit`` but is not listed.

    Ids may be null or duplicated, and texts may be of any length. Duplicate rows get identical
    results, empty input gives empty output, and input columns named like the added ones are
    overwritten.
    """
    index = build_index(docs, None, items, id_col, text_col) if index is None else index
    is_exact = F.col("n_gaps") == 0
    spans = F.collect_set(F.when(is_exact, F.struct("first_word", "last_word")))
    matched_positions = F.flatten(
        F.transform(spans, lambda s: F.sequence(s["first_word"], s["last_word"]))
    )
    exact_items = F.collect_set(F.when(is_exact, F.col("item_id")))
    summaries = (
        find_matches(index, items, window_words, slop)
        .groupBy(DOC_KEY)
        .agg(
            F.size(F.array_distinct(matched_positions)).alias("n_hit"),
            F.sort_array(exact_items).alias("item_ids"),
            F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
                "near_item_ids"
            ),
        )
    )
    sentinel_postings = index.filter(F.col("term") == F.xxhash64(F.lit(_END_SENTINEL)))
    word_counts = sentinel_postings.groupBy(DOC_KEY).agg(F.max("at").alias("n_words"))

    passthrough = PassthroughRows(docs, **doc_key(id_col, text_col))
    results = word_counts.join(summaries.hint("merge"), DOC_KEY, "left")
    empty_item_ids = F.array().cast(summaries.schema["item_ids"].dataType)
    return passthrough.restore(
        passthrough.frame.join(results.hint("merge"), DOC_KEY, "left"),
        n_words=F.col("n_words").cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        item_ids=F.coalesce("item_ids", empty_item_ids),
        near_item_ids=F.coalesce("near_item_ids", empty_item_ids),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows for which ``find_matches`` finds a match. Null and empty texts are kept."""
    index = build_index(docs, None, items, id_col, text_col)
    matches = find_matches(index, items, window_words, slop)
    contaminated = broadcast_if_small(stored(matches.select(DOC_KEY).distinct()))
    passthrough = PassthroughRows(docs, **doc_key(id_col, text_col))
    return passthrough.restore(
        passthrough.frame.join(contaminated, DOC_KEY, "left_anti")
    )

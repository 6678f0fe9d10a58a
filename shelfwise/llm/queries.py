"""One report per operator over the full ``documents`` table, with one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe,
    decontamination,
    jaccard,
    language_id,
    licenses,
    line_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)
from shelfwise.llm.columns import text_or_empty
from shelfwise.llm.shingles import SimilarityConfig
from shelfwise.llm.steps import stored
from shelfwise.llm.tables import read_documents, read_table


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to this fold; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    texts_per_language: int = language_id.TEXTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict each document's language, with a quarter of the labels ``held_out`` for evaluation.

    The model is trained on at most ``texts_per_language`` of the remaining documents per language.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    train_docs = docs.filter("NOT held_out")
    model = language_id.fit_language_model(
        train_docs, texts_per_language=texts_per_language
    )
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_family",
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    chunking: line_dedup.ChunkingConfig = line_dedup.ChunkingConfig(),
) -> DataFrame:
    """Return each document's text without the chunks of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(
        read_documents(spark, data_dir), chunking
    ).select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words in ``window_words``-grams shared with a ``benchmark`` item."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    encoding = bpe.load_encoding(rank_file)
    encoded = bpe.encode(read_documents(spark, data_dir), encoding)
    return bpe.decode(encoded, encoding).select(
        "doc_id",
        "n_tokens",
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    limits: quality_rules.QualityThresholds = quality_rules.QualityThresholds(),
) -> DataFrame:
    """Check each document's basic quality metrics and its distance from its language reference."""
    docs = read_documents(spark, data_dir)
    references = quality_rules.language_references(docs)
    evaluated = quality_rules.apply_quality_rules(docs, references, limits)
    return evaluated.drop("text", "lang", "source", "n_chars")


def sentence_token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, allocating each token to the sentence it overlaps most."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    section_counts = token_counts.count_section_tokens(
        docs, bpe.load_encoding(rank_file)
    )
    return section_counts.select(
        "doc_id",
        "n_tokens",
        F.size("section_tokens").cast("long").alias("n_sentences"),
        "n_crossing",
        F.col("section_tokens").cast("array<int>").alias("sentence_tokens"),
        F.col("section_ends").alias("sentence_ends"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    texts_per_label: int = quality_classifier.TEXTS_PER_LABEL,
    blocks_per_text: int = quality_classifier.BLOCKS_PER_TEXT,
) -> DataFrame:
    """Score each document's quality, with a third of the ``labels`` ``held_out`` for evaluation.

    The model is trained on at most ``texts_per_label`` of the remaining documents per label, and
    its dictionaries on at most ``blocks_per_text`` blocks per document.
    """
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_classifier(
        docs,
        train_labels,
        texts_per_label=texts_per_label,
        blocks_per_text=blocks_per_text,
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
        "advantage",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Label each document with the minimum id in its connected component by shingle similarity."""
    grouped = jaccard.group_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license and a list of all licenses it mentions."""
    matched_licenses = F.sort_array(F.array_distinct("license_matches.license"))
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "license_kind",
        "license_dice",
        F.size("license_matches").cast("long").alias("n_matches"),
        F.array_join(matched_licenses, ",").alias("all_licenses"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, by language, source and length."""
    text = text_or_empty("text")
    size = F.octet_length(text).cast("long") + 1
    docs = read_table(spark, data_dir, "documents").withColumns(
        {"size": size, "log_size": F.log2(size), "text_crc32": F.crc32(text)}
    )
    docs = stored(docs.drop("text", "n_chars"))
    tree = sharding.fit_kd_tree(
        docs,
        ["lang", "source", "log_size"],
        F.col("size"),
        max_shards=n_shards,
        key=["doc_id", "text_crc32"],
    )
    return sharding.assign_shards(docs, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

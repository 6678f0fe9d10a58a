"""Five-stage pipeline from raw documents to training token ids. Each stage is saved as Parquet.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Every stage accepts an empty table, and
ids may be null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, decontamination, jaccard, language_id, line_dedup
from shelfwise.llm.columns import PassthroughRows
from shelfwise.llm.tables import repartition_if_small, read_table
from shelfwise.session import resolve_output_dir
from shelfwise.sources import filesystem
from shelfwise.sources.arrivals import Files
from shelfwise.sources.inputs import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot classify confidently.

    A document is dropped if its text is null or has no letters, or if its most likely language has
    a probability below 0.5. A document's own ``lang`` may be null and is not used for prediction.
    """
    docs = repartition_if_small(docs)
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. All others are kept, even if null or empty.
    """
    passthrough = PassthroughRows(docs)
    text_col = passthrough.slot("text")
    n_chars = F.col(passthrough.slot("n_chars"))
    deduped_df = line_dedup.remove_repeated_chunks(
        passthrough.frame, id_col=passthrough.slot("doc_id"), text_col=text_col
    )
    has_removed_lines = F.size("removed_lines") > 0
    return passthrough.restore(
        deduped_df.filter(~has_removed_lines | F.col(text_col).rlike(r"\S")),
        n_chars=F.when(has_removed_lines, F.length(text_col)).otherwise(n_chars),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (80% Jaccard similarity).

    Exact duplicate rows are deduplicated too. Texts without words are never grouped and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Shorter items must match in full. Null or empty texts are kept; null or empty items never match.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(repartition_if_small(docs), benchmark_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Null and empty texts both encode to an empty list. Existing columns with these names are
    overwritten.
    """
    return bpe.encode(repartition_if_small(docs), bpe.load_encoding(), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is checkpointed under ``output_dir`` (by default, a new subdirectory of the shared
    directory) and read back as the next stage's input. To resume an interrupted run, pass the same
    ``output_dir``: stages already completed for the same input files are skipped.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs_path = table_path(sf_dir, "documents")
    benchmark_path = table_path(sf_dir, "benchmark")
    input_version = Files.under(spark, docs_path, benchmark_path).version
    docs = spark.read.parquet(docs_path)
    for stage_name, stage in STAGES:
        stage_dir = f"{output_root}/{stage_name}/{input_version}"
        n_attempts = len(filesystem.entries(spark, stage_dir))
        if not filesystem.exists(spark, f"{stage_dir}/{n_attempts}/_SUCCESS"):
            n_attempts += 1
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{n_attempts}")
        docs = spark.read.parquet(f"{stage_dir}/{n_attempts}")
    return docs

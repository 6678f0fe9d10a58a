"""Readers for the corpus tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import core_count
from shelfwise.sources.inputs import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
# Spark's minimum file split size, which is a lot of work for one task when processing text.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table too small for one input split per core. Larger tables are not shuffled."""
    n_cores = core_count(docs.sparkSession)
    n_bytes = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        docs
        if n_bytes >= n_cores * _MIN_SPLIT_BYTES
        else docs.repartition(n_cores, "doc_id")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with enough partitions to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))

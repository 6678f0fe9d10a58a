"""Read and write crawled pages as a directory with one ``<fetch_id>.html`` file per page."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import filesystem


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file into a ``fetch_id`` and ``html`` row, verbatim except for invalid UTF-8."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(directory)
    )
    stem = F.regexp_extract("path", r"([^/]*)\.html\z", 1)
    return files.select(
        stem.try_cast("bigint").alias("fetch_id"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def write_page_files(pages: DataFrame, directory: str) -> int:
    """Write each non-empty page as a UTF-8 file in a new directory and return the file count.

    Spark's writers cannot set a file name per row, so tasks write the files directly. Each file is
    written to a temporary path and then renamed, making retries and speculative execution safe.
    """
    spark = pages.sparkSession
    if filesystem.entries(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    uri = filesystem.qualify_path(spark, directory).replace("s3a://", "s3://", 1)
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{root}/_attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for fetch_id, html in zip(
                batch["fetch_id"].to_pylist(), batch["html"], strict=True
            ):
                with fs.open_output_stream(temp_path) as file:
                    file.write(html.as_buffer())
                fs.move(temp_path, f"{root}/{fetch_id}.html")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    non_empty = pages.filter(F.col("html") != "").select("fetch_id", "html")
    return (
        non_empty.mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )

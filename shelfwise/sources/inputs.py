"""Locate and read input tables.

``data_dir`` is a directory or a comma-separated list of directories; the first one containing a
table takes precedence. A table is either ``<name>.parquet`` (a file or a directory of files) or a
stored table from an upstream job, so one job's ``output_dir`` can be the next job's ``data_dir``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import repartition_across_cores
from shelfwise.sources import filesystem
from shelfwise.sources.arrivals import Files
from shelfwise.sources.schemas import INPUT_TABLES, FALLBACK_TABLES, STORED_TABLES
from shelfwise.sources.tables import StoredTable


def _split_data_dirs(spark: SparkSession, data_dir: str) -> list[str]:
    is_list = "," in data_dir and not filesystem.exists(spark, data_dir)
    return data_dir.split(",") if is_list else [data_dir]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table within a single directory."""
    return f"{data_dir}/{name}.parquet"


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the files or directories that currently make up a table."""
    for directory in _split_data_dirs(spark, data_dir):
        if filesystem.exists(spark, table_path(directory, name)):
            return [table_path(directory, name)]
        if name in FALLBACK_TABLES:
            table = StoredTable(
                spark, f"{directory}/{FALLBACK_TABLES[name]}", INPUT_TABLES[name]
            )
            if table.exists():
                return table.folders()
    raise FileNotFoundError(f"there is no table {name} in {data_dir}")


def table_files(spark: SparkSession, data_dir: str, name: str) -> Files:
    """List a table's current data files."""
    return Files.under(spark, *table_paths(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        *table_paths(spark, data_dir, name)
    )


def read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of HTML pages, partitioned to parallelize parsing across all cores."""
    pages = read_table(spark, data_dir, name)
    return repartition_across_cores(pages, pages.columns[0])


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all ``INPUT_TABLES`` and ``STORED_TABLES`` found in ``data_dir``, keyed by name."""
    tables = {}
    for directory in reversed(_split_data_dirs(spark, data_dir)):
        entry_names = filesystem.entries(spark, directory)
        for name in INPUT_TABLES:
            if f"{name}.parquet" in entry_names:
                tables[name] = read_table(spark, directory, name)
        for name, ddl in STORED_TABLES.items():
            if name in entry_names:
                tables[name] = StoredTable(spark, f"{directory}/{name}", ddl).read()
    return tables


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source, with its declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for directory in _split_data_dirs(spark, data_dir):
        if filesystem.exists(spark, table_path(directory, name)):
            break
    # The file source requires a plain path to be a directory; a glob also works for a single file.
    return reader.parquet(table_path(directory, f"{{{name}}}"))


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query)

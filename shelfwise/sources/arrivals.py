"""Track which input files a job has processed, for incremental ingestion.

Files are identified by ``file_key``, a hash of path, size and modification time. An overwritten
file therefore counts as new, even if its name and size are unchanged.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import create_local_frame
from shelfwise.sources.tables import StoredTable

# Approximate limits per batch of new files. An interrupted job loses at most one batch of work.
BATCH_BYTES = 1 << 40
BATCH_FILES = 20_000


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of ``values`` that is safe to use in a directory name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _file_key() -> Column:
    cols = (
        F.col("_metadata")[f"file_{name}"]
        for name in ("path", "size", "modification_time")
    )
    return F.xxhash64(*cols).alias("file_key")


@dataclass(frozen=True)
class Files:
    """A listing of Parquet files (``path``, ``file_key`` and ``length``), sorted by path."""

    spark: SparkSession
    entries: Sequence[Row]

    @classmethod
    def under(cls, spark: SparkSession, *paths: str) -> Self:
        """List the data files under ``paths`` as Spark would for a scan, without opening them."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listing = reader.load(list(paths)).select("path", _file_key(), "length")
        return cls(spark, sorted(listing.collect()))

    @property
    def version(self) -> str:
        """A fingerprint that changes when any file is added, removed or replaced."""
        return compute_fingerprint(*(file.file_key for file in self.entries))

    def keys(self) -> DataFrame:
        """Return a DataFrame with one row per ``file_key``."""
        return create_local_frame(
            self.spark, ([f.file_key] for f in self.entries), "file_key bigint"
        )

    def read(self, ddl: str) -> DataFrame:
        """Read only the listed files, adding a ``file_key`` column."""
        escaped_paths = (
            re.sub(r"([\\*?\[\]{}])", r"\\\1", file.path) for file in self.entries
        )
        return (
            self.spark.read.schema(ddl).parquet(*escaped_paths).select("*", _file_key())
        )

    def unread_batches(self, processed_log: StoredTable) -> Iterator["Files"]:
        """Yield batches of the files whose keys are not in ``processed_log``."""
        pending_files = self.entries
        if processed_log.exists():
            processed_keys = processed_log.read().select("file_key").distinct()
            new_keys = {
                row.file_key for row in self.keys().subtract(processed_keys).collect()
            }
            pending_files = [
                file for file in pending_files if file.file_key in new_keys
            ]
        batch, n_bytes = [], 0
        for file in pending_files:
            if batch and (
                n_bytes + file.length > BATCH_BYTES or len(batch) == BATCH_FILES
            ):
                yield Files(self.spark, batch)
                batch, n_bytes = [], 0
            batch.append(file)
            n_bytes += file.length
        if batch:
            yield Files(self.spark, batch)


class ProcessedFileLog(StoredTable):
    """A log of the input files that a job has finished processing."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "path string, file_key bigint, length bigint")

    def record(self, *batches: Files) -> None:
        """Mark the files in ``batches`` as processed."""
        entries = (file for batch in batches for file in batch.entries)
        self.append(create_local_frame(self.spark, entries, self.ddl).coalesce(1))

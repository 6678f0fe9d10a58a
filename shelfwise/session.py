"""Helpers for Spark sessions, the shared working directory, caching and parallelism."""

import math
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Pages and survey rows compress 10x or more, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs share many stages, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tasks are short in local mode, so task count and startup overhead dominate.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
}

MIN_BYTES_PER_CORE = 16 << 20
# Grouping this many survey rows takes about 100 MB per task.
ROWS_PER_TASK = 500_000

_CONFIG_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run in any other session."""
    builder = SparkSession.builder.appName("shelfwise").config(map=DEFAULT_SETTINGS)
    if master:
        builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    with _CONFIG_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def limit_arrow_batches(spark: SparkSession, n_bytes: int) -> None:
    """Cap Arrow batches at about ``n_bytes``, unless the session's limit is already lower.

    Spark reads the limit at execution time, not when a DataFrame is defined, so it is left set.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(config_key)) > n_bytes:
        spark.conf.set(config_key, str(n_bytes))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/shelfwise-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block."""
    # Without this setting, AQE cannot coalesce a cached plan's small shuffle partitions.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with configured(frame.sparkSession, coalesce_settings):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def fills_all_cores(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is enough to give each core a partition."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes >= core_count(rows.sparkSession) * MIN_BYTES_PER_CORE


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by ``key`` so that it uses every core.

    Spark sizes partitions by bytes, and would process such data in only one or two tasks. Large
    inputs are returned without a shuffle.
    """
    return (
        rows
        if fills_all_cores(rows)
        else rows.repartition(core_count(rows.sparkSession), key)
    )


def partition_sizing_for(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager that sizes scan and shuffle partitions to about ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, but a 2-byte Parquet row can take 200 bytes once
    grouped. Calling this triggers a count of ``rows``. Scans never split a Parquet row group.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    if n_tasks <= core_count(spark):
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, shuffle_partition_count(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model parameters, that needs no tasks to read."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

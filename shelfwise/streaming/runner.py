"""Run streaming queries that write to stored tables.

No job sets a watermark, because late data must never be dropped. State is therefore retained for
every key, off-heap in RocksDB. A replayed micro-batch writes the same rows again, but upserts and
tagged appends are idempotent, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import configured, core_count, is_local
from shelfwise.sources.inputs import stream_table
from shelfwise.sources.tables import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _query_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, respecting session overrides. A query copies them at startup."""
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_SETTINGS.items()
    }
    if is_local(spark):
        # Each partition has its own state store, so partitions cannot be coalesced.
        settings["spark.sql.shuffle.partitions"] = str(core_count(spark))
    return settings


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs. With
    an ``interval`` such as ``"1 minute"`` it runs on a processing-time trigger until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        return stream_table(spark, data_dir, name, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        table: StoredTable,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        """Run ``write_batch`` on each micro-batch in update mode; return the final ``table``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        with configured(stream.sparkSession, _query_settings(stream.sparkSession)):
            query = writer.option(
                "checkpointLocation", f"{table.path}/_progress"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return table.read()

    def upsert(self, stream: DataFrame, table: StoredTable) -> DataFrame:
        """Keep ``table`` in sync with a streaming aggregation by upserting changed rows."""
        return self.run(stream, table, lambda changes, _: table.upsert(changes))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, no matter how late the duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled
    to one task. Deduplicating within each Arrow batch first cuts that volume by up to 10,000x.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~batch["request_id"].to_pandas().duplicated()))

    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )

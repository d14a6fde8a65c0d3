"""Shared utilities for streaming jobs.

Clinical records can arrive years late and must not be dropped, so no job sets a watermark. State
is stored in RocksDB or in tables and does not need to fit in memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chartlake.session import overridden
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.table import MicroBatch
from chartlake.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 64 * 1024**3
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a callable that reads its output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str) -> None:
        """Resume from the checkpoint and trigger a micro-batch every `interval`, e.g. `1 minute`.

        Only this mode enables changelog checkpointing, which relies on Spark snapshotting state in
        the background. `catch_up` exits before that, so each restart would replay the full changelog.
        """
        spark = SparkSession.active()
        with overridden(
            spark, CHANGELOG_SETTING, spark.conf.get(CHANGELOG_SETTING, "true")
        ):
            query = self.writer.trigger(processingTime=interval).start()
        query.awaitTermination()


def read_inbox(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files under `path` recursively as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        # By default, Spark ignores files more than a week older than the latest file it has seen.
        maxFileAge="36500d",
    )
    return reader.parquet(path)


def get_checkpoint_location(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/progress/{name}"


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, MicroBatch], None],
) -> DataStreamWriter:
    """Call `handler` on each micro-batch. After a failure, the last batch is replayed unchanged."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts but changes if the checkpoint directory is lost.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, MicroBatch(query_id, batch_id))

    writer = stream.writeStream.option(
        "checkpointLocation", get_checkpoint_location(warehouse, name)
    )
    return writer.foreachBatch(process_batch)


def build_upsert_job(
    aggregated_df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the updated groups of a streaming aggregation into table `name`.

    A replayed batch yields the same rows for the same keys, so the upsert is idempotent.
    """
    table = KeyedTable(warehouse, name, aggregated_df.schema, keys)
    writer = for_each_batch(
        aggregated_df, warehouse, name, lambda batch_df, _: table.merge(batch_df)
    )
    return StreamJob(writer.outputMode("update"), table.read)

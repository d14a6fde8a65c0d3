"""Spark session configuration, checkpointing and scratch space on shared storage."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

ROWS_PER_TASK = 500_000

# These affect query results, so they are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory usage, so cluster configuration takes precedence.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the key count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, tasks and file listings are cheap, so optimize for core utilization.
LOCAL_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    defaults = dict(DEFAULT_SETTINGS)
    if _is_local(spark):
        defaults |= LOCAL_DEFAULT_SETTINGS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset_defaults | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a configured session. The master and resources usually come from `spark-submit`."""
    builder = SparkSession.builder.appName("chartlake")
    return configure(
        builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a setting. Streams started inside the context keep the override."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to reliable storage that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table under the checkpoint directory.

    Unlike a checkpoint, a table gives the planner an accurate size and supports column pruning.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_iteration(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an iteration's output as a scratch table and return it with its row count.

    A checkpoint would inherit Spark's size estimate. Joins multiply estimates, so after a dozen
    iterations the estimate has millions of digits and query planning stalls.
    """
    observation = Observation()
    materialized = scratch_table(rows.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and lets each partition sort in memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so that Spark can scan it without Python workers."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and wait for all of them, even if one fails."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}

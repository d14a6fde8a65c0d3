"""Replay stored tables through a streaming job to backfill it or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, floor, rand

from chartlake.session import run_in_parallel, overridden, choose_partition_count
from chartlake.sources.storage import Folder
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.jobs import StreamJob, read_inbox

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def replay(
    build_job: Callable[..., StreamJob],
    warehouse: Warehouse,
    waves: int = 3,
    **tables: DataFrame,
) -> DataFrame:
    """Stream each row of `tables` once, in `waves` random splits, and return the job's final result.

    `build_job` receives the warehouse and one stream per table, as keyword arguments of the same
    names. The job stops after each wave and restarts from its checkpoint for the next.

    Each micro-batch opens and commits a state store and writes a file per partition regardless of
    row count, and Spark never coalesces these partitions. A new job's shuffle partition count is
    therefore based on the core count and input row count, capped at the session's setting.
    """
    spark = warehouse.spark
    with Folder.temporary(spark, "replay") as temp_dir:

        def split_into_waves(name: str) -> int:
            metrics = Observation()
            split_df = tables[name].withColumn("wave", floor(rand(seed=0) * waves))
            split_df = split_df.observe(metrics, count("*").alias("rows"))
            split_df.write.partitionBy("wave").parquet(
                f"{temp_dir.path}/waiting/{name}"
            )
            temp_dir.make(f"inbox/{name}")
            return metrics.get["rows"]

        row_count = sum(run_in_parallel(spark, split_into_waves, tables).values())
        streams = {
            name: read_inbox(spark, f"{temp_dir.path}/inbox/{name}", df.schema)
            for name, df in tables.items()
        }
        num_partitions = min(
            choose_partition_count(spark, row_count),
            int(spark.conf.get(PARTITIONS_SETTING)),
        )
        with overridden(spark, PARTITIONS_SETTING, num_partitions):
            job = build_job(warehouse, **streams)
            for wave in range(waves):
                for name in tables:
                    if temp_dir.exists(f"waiting/{name}/wave={wave}"):
                        temp_dir.move(
                            f"waiting/{name}/wave={wave}", f"inbox/{name}/{wave}"
                        )
                job.catch_up()
    return job.result()

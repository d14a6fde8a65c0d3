"""Streaming jobs that process incoming observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnull, to_date

from chartlake.functions.clinical import VITAL_SIGNS
from chartlake.operators import labs
from chartlake.operators.conform import valid_records
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.selections import numeric_observations
from chartlake.operators.timelines import observations_to_visits, merge_visits
from chartlake.operators.versions import max_row_per_group
from chartlake.sources.keyed_table import KeyedTable
from chartlake.sources.table import MicroBatch
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.jobs import StreamJob, for_each_batch, build_upsert_job


def _timestamped_vitals(observations: DataFrame) -> DataFrame:
    return numeric_observations(observations, VITAL_SIGNS).filter(
        "effective_date IS NOT NULL"
    )


def daily_vitals(warehouse: Warehouse, observations: DataFrame) -> StreamJob:
    """Maintain statistics per UTC day and vital sign, computed from deduplicated readings."""
    keys = ["day", "code", "value_unit"]
    # The state store compares raw bytes, so add zero to normalize -0.0 to 0.0 for deduplication.
    value_sql = "value_quantity + 0 AS value"
    daily_stats_df = (
        _timestamped_vitals(observations)
        .selectExpr("observation_id", "code", "value_unit", "effective_date", value_sql)
        .dropDuplicates()
        .withColumn("day", to_date("effective_date"))
        .groupBy(*keys)
        .agg(
            count("*").alias("reading_count"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return build_upsert_job(daily_stats_df, warehouse, "daily_vitals", keys)


def latest_vitals(warehouse: Warehouse, observations: DataFrame) -> StreamJob:
    """Maintain the most recently measured value per patient and vital sign."""
    keys = ["patient_id", "code"]
    reading_columns = ["observation_id", "value_quantity", "value_unit"]
    vitals_df = _timestamped_vitals(observations).filter("code IS NOT NULL")
    latest_df = max_row_per_group(
        vitals_df, keys, ["effective_date", "loaded_at", *reading_columns]
    )
    output_df = latest_df.select(*keys, *reading_columns, "effective_date")
    return build_upsert_job(output_df, warehouse, "latest_vitals", keys)


def lab_alerts(
    warehouse: Warehouse, staged: DataFrame, history: DataFrame
) -> StreamJob:
    """Append an alert for each staged lab result that is an outlier against stored `history`.

    Invalid records are skipped. The baselines are computed once, when the job is built.
    """
    baselines_df = broadcast_if_small(labs.compute_baselines(history))
    alerts_df = labs.detect_lab_alerts(
        valid_records(staged, "observations"), baselines_df
    )
    table = warehouse.table("lab_alerts", alerts_df.schema.toNullable())
    return StreamJob(
        for_each_batch(alerts_df, warehouse, "lab_alerts", table.append), table.read
    )


def visit_sessions(warehouse: Warehouse, observations: DataFrame) -> StreamJob:
    """Sessionize observations into visits. Late-arriving rows may extend or merge existing visits.

    Spark's session windows either drop late rows or emit every session in every batch. Instead,
    each micro-batch reads only its patients' buckets, merges with their existing visits, and writes
    only the changes.
    """
    visit_stream = observations_to_visits(observations)
    keys = ["patient_id", "visit_start"]
    table = KeyedTable(warehouse, "visits", visit_stream.schema, keys)

    def upsert_visits(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_df = table.read(
            broadcast_if_small(batch_df.select("patient_id").distinct())
        )
        changes_df = (
            merge_visits(existing_df.unionByName(batch_df))
            .join(
                existing_df.selectExpr(*keys, "row_count AS rows_before"), keys, "full"
            )
            .filter("NOT row_count <=> rows_before")
            .withColumn("is_deleted", isnull("row_count"))
        )
        table.merge(changes_df, batch)

    return StreamJob(
        for_each_batch(visit_stream, warehouse, "visits", upsert_visits), table.read
    )

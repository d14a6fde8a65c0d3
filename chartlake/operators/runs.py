"""Run ledger operations and per-run quality metrics."""

import secrets
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    format_string,
    lit,
    max_by,
    struct,
    to_json,
)

from chartlake import schemas
from chartlake.operators.record_sets import RecordSet, summarize_tables

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

_LEDGER_COUNT_COLUMNS = [
    "files_processed",
    *(f"{table}_loaded" for table in schemas.CLINICAL_TABLES),
]
_COMPLETION_COLUMNS = [
    "completed_at",
    "status",
    *_LEDGER_COUNT_COLUMNS,
    "error_message",
]


def build_new_runs(
    deliveries: DataFrame,
    source: str,
    started_at: datetime,
    max_files: int | None = None,
) -> DataFrame:
    """Build a `running` ledger row for each distinct `source_prefix`, with parameters as JSON.

    A run ID is the UTC start time plus eight hex digits, incremented from a random offset so that
    runs started together cannot collide. IDs are nondeterministic: store the result before reuse.
    """
    num_partitions = deliveries.sparkSession.sparkContext.defaultParallelism
    # Partition p numbers its rows p, p + num_partitions, p + 2 * num_partitions and so on.
    row_index_sql = f"(monotonically_increasing_id() & {2**33 - 1}) * {num_partitions} + spark_partition_id()"
    id_suffix = expr(f"({secrets.randbits(32)}L + {row_index_sql}) & {2**32 - 1}")
    id_format = f"{started_at.astimezone(timezone.utc):%Y%m%d_%H%M%S}_%08x"
    parameters = struct(
        lit(source).alias("source_bucket"),
        "source_prefix",
        lit(max_files).cast("bigint").alias("max_files"),
    )
    run_columns = {
        "run_id": format_string(id_format, id_suffix),
        "started_at": lit(started_at),
        "status": lit(RUNNING),
        "source_bucket": lit(source),
        "parameters": to_json(parameters, {"ignoreNullFields": "false"}),
    }
    prefixes = deliveries.select("source_prefix").distinct().coalesce(num_partitions)
    return prefixes.withColumns(run_columns).to(schemas.LOAD_RUNS)


def completions_from_totals(totals: DataFrame) -> DataFrame:
    """Build completion records from run totals. A `violation` fails a run and zeroes its counts."""
    total_columns = [
        "files_processed",
        *(f"{table}_count" for table in schemas.CLINICAL_TABLES),
    ]
    return totals.selectExpr(
        "run_id",
        f"if(violation IS NULL, '{SUCCESS}', '{FAILED}') AS status",
        *(
            f"if(violation IS NULL, coalesce({total_column}, 0), 0) AS {ledger_column}"
            for total_column, ledger_column in zip(
                total_columns, _LEDGER_COUNT_COLUMNS, strict=True
            )
        ),
        "violation AS error_message",
    )


def build_failed_completions(runs: DataFrame, message: str) -> DataFrame:
    """Build completion records that mark all `runs` as failed, with zero counts."""
    zero_counts = {column: lit(0) for column in _LEDGER_COUNT_COLUMNS}
    failure_columns = {"status": lit(FAILED), "error_message": lit(message)}
    return runs.select("run_id").withColumns(zero_counts | failure_columns)


def apply_completions(ledger: DataFrame, completions: DataFrame) -> DataFrame:
    """Return the ledger updated with each run's latest completion, by `completion_id`."""
    latest_completions = completions.groupBy("run_id").agg(
        max_by(struct(*_COMPLETION_COLUMNS), "completion_id").alias("ending")
    )
    return ledger.join(latest_completions, "run_id", "left").selectExpr(
        *(
            (
                f"if(ending IS NULL, {name}, ending.{name}) AS {name}"
                if name in _COMPLETION_COLUMNS
                else name
            )
            for name in ledger.columns
        )
    )


def run_history(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently started runs, with their duration in whole seconds."""
    return (
        ledger.orderBy(desc("started_at"), "run_id")
        .limit(limit)
        .selectExpr(
            "run_id",
            "started_at",
            "completed_at",
            "status",
            *_LEDGER_COUNT_COLUMNS,
            "(unix_micros(completed_at) - unix_micros(started_at)) DIV 1000000 AS duration_seconds",
        )
    )


def _safe_divide(dividend: str, divisor: str) -> Column:
    return expr(f"if({divisor} > 0, ({dividend}) / ({divisor}), 0D)")


def compute_quality_metrics(metrics: DataFrame) -> DataFrame:
    """Derive rates from raw run counters. Null counters and undefined rates default to 0."""
    record_counters = [f"{table}_count" for table in schemas.CLINICAL_TABLES]
    counters = [
        "files_processed",
        "files_failed",
        *record_counters,
        "processing_duration_seconds",
    ]
    rates = {
        "success_rate": _safe_divide(
            "100D * files_processed", "files_processed + files_failed"
        ),
        "conditions_per_patient": _safe_divide("conditions_count", "patients_count"),
        "observations_per_patient": _safe_divide(
            "observations_count", "patients_count"
        ),
        "records_per_second": _safe_divide(
            " + ".join(record_counters), "processing_duration_seconds"
        ),
    }
    filled = metrics.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in counters}
    )
    return filled.withColumns(rates).selectExpr(*schemas.QC_SUMMARY.names)


def quality_metrics_from_totals(totals: DataFrame, ended_at: datetime) -> DataFrame:
    """Compute quality metrics for runs ending at `ended_at`, from their totals and `started_at`."""
    duration = expr("(unix_micros(created_at) - unix_micros(started_at)) / 1e6")
    timestamped = totals.withColumn("created_at", lit(ended_at))
    return compute_quality_metrics(
        timestamped.withColumn("processing_duration_seconds", duration)
    )


def run_outcomes(ledger: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join the ledger to the quality metrics, which exist only for successful runs."""
    return ledger.join(metrics.drop("files_processed"), "run_id", "left").selectExpr(
        "source_prefix",
        "run_id",
        "status",
        "files_processed",
        "files_failed",
        *(f"{table}_loaded" for table in schemas.CLINICAL_TABLES),
        "success_rate",
        "conditions_per_patient",
        "observations_per_patient",
        "observation_date_min",
        "observation_date_max",
        "error_message",
    )


def count_stored_rows(tables: RecordSet, key: str = "run_id") -> DataFrame:
    """Count rows by `key`, with one count column named after each table."""
    counts = summarize_tables(tables, lambda _, df: df.groupBy(key).count())
    return counts.groupBy(key).agg(
        *(
            expr(f"sum(if(table_name = '{table}', count, 0)) AS {table}")
            for table in tables
        )
    )


def reconcile_row_counts(ledger: DataFrame, tables: RecordSet) -> DataFrame:
    """Compare the ledger's reported row counts with the stored row counts, per run and table."""
    count_structs = ", ".join(
        f"struct('{t}' AS table_name, status, {t}_loaded AS reported_rows, "
        f"coalesce({t}, 0) AS stored_rows)"
        for t in tables
    )
    verdict_sql = f"""CASE
        WHEN status IS NULL THEN 'unknown_run'
        WHEN status = '{RUNNING}' THEN 'unfinished'
        WHEN stored_rows = coalesce(reported_rows, 0) THEN 'match'
        WHEN stored_rows > coalesce(reported_rows, 0) THEN 'surplus'
        ELSE 'missing' END"""
    return (
        ledger.join(count_stored_rows(tables), "run_id", "full")
        .selectExpr("run_id", f"inline(array({count_structs}))")
        .withColumn("verdict", expr(verdict_sql))
    )


def delivery_status(ledger: DataFrame, tables: RecordSet) -> DataFrame:
    """Count each delivery's successful runs, unfinished runs and rows stored across all runs."""
    return (
        ledger.join(count_stored_rows(tables), "run_id", "left")
        .groupBy("source_prefix")
        .agg(
            expr(f"count_if(status = '{SUCCESS}') AS successful_runs"),
            expr(f"count_if(status = '{RUNNING}') AS running_runs"),
            *(
                expr(f"coalesce(sum({t}), 0) AS {t.removesuffix('s')}_rows")
                for t in tables
            ),
        )
    )

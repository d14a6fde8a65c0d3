"""Streaming jobs that process incoming bundle files."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, date_trunc, expr, lit

from chartlake import schemas
from chartlake.operators import runs
from chartlake.operators.bundles import parse_bundles
from chartlake.operators.record_sets import RecordSet, stamp_lineage
from chartlake.plans.ingest import parsed_once
from chartlake.plans.ledger import utc_now
from chartlake.session import run_in_parallel
from chartlake.sources.table import MicroBatch
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.jobs import StreamJob, for_each_batch, build_upsert_job

_OUTCOME_SQL = """CASE
    WHEN reason IS NOT NULL THEN 'failed'
    WHEN violation IS NOT NULL THEN 'rejected'
    ELSE 'loaded' END"""


def ingest_bundles(warehouse: Warehouse, files: DataFrame) -> StreamJob:
    """Load each incoming file exactly once, recording one load run per micro-batch.

    A stream cannot fail an entire delivery, so only the file containing an invalid record is
    `rejected`. It is quarantined in the same way as a file that `failed` to parse.
    """
    writer = for_each_batch(
        files, warehouse, "ingest_bundles", partial(_load_batch, warehouse)
    )
    return StreamJob(writer, partial(_rows_per_file, warehouse))


def _append_idempotently(
    warehouse: Warehouse, tables: RecordSet, batch: MicroBatch
) -> None:
    def append_to_table(name: str) -> int:
        return warehouse.table(name).append(tables[name], batch)

    run_in_parallel(warehouse.spark, append_to_table, tables)


def _load_batch(warehouse: Warehouse, files: DataFrame, batch: MicroBatch) -> None:
    # The run ID must stay the same when a partially written batch is replayed.
    run_id = f"stream_{batch.stream[:8]}_{batch.number}"
    started_at = utc_now()
    with parsed_once(files) as parsed_df:
        outcomes_df = parsed_df.withColumns(
            {"outcome": expr(_OUTCOME_SQL), "run_id": lit(run_id)}
        )
        loaded_df = outcomes_df.filter("outcome = 'loaded'")
        records = {
            name: loaded_df.selectExpr("object_name AS source_file", f"inline({name})")
            for name in schemas.CLINICAL_TABLES
        }
        quarantined_df = outcomes_df.filter("outcome <> 'loaded'")
        tables = stamp_lineage(records, run_id, started_at) | {
            "quarantine": quarantined_df.withColumn(
                "reason", coalesce("reason", "violation")
            ),
            "file_outcomes": outcomes_df,
        }
        _append_idempotently(warehouse, tables, batch)
        _append_idempotently(
            warehouse, _build_run_records(outcomes_df, run_id, started_at), batch
        )


def _build_run_records(
    files: DataFrame, run_id: str, started_at: datetime
) -> RecordSet:
    """Build the `load_runs` and `qc_summary` rows for a micro-batch that has been written."""
    loaded_filter = "FILTER (WHERE outcome = 'loaded')"
    totals_df = files.agg(
        lit(run_id).alias("run_id"),
        lit(started_at).alias("started_at"),
        expr("count_if(outcome = 'loaded') AS files_processed"),
        expr("count_if(outcome <> 'loaded') AS files_failed"),
        expr(f"min(observation_date_min) {loaded_filter} AS observation_date_min"),
        expr(f"max(observation_date_max) {loaded_filter} AS observation_date_max"),
        *(
            expr(f"coalesce(sum({t}_count) {loaded_filter}, 0) AS {t}_count")
            for t in schemas.CLINICAL_TABLES
        ),
    )
    completed_at = utc_now()
    run_df = totals_df.withColumns(
        {"completed_at": lit(completed_at), "status": lit(runs.SUCCESS)}
    )
    run_df = run_df.withColumnsRenamed(
        {f"{t}_count": f"{t}_loaded" for t in schemas.CLINICAL_TABLES}
    )
    return {
        "load_runs": run_df.to(schemas.LOAD_RUNS),
        "qc_summary": runs.quality_metrics_from_totals(totals_df, completed_at),
    }


def _rows_per_file(warehouse: Warehouse) -> DataFrame:
    clinical_tables = {
        name: warehouse.table(name).read() for name in schemas.CLINICAL_TABLES
    }
    row_counts_df = runs.count_stored_rows(clinical_tables, "source_file")
    outcomes_df = warehouse["file_outcomes"]
    return outcomes_df.join(
        row_counts_df, expr("object_name = source_file"), "left"
    ).selectExpr(
        "object_name",
        "outcome",
        *(
            f"coalesce({name}, 0) AS {name.removesuffix('s')}_rows"
            for name in clinical_tables
        ),
    )


def ingest_quality(warehouse: Warehouse, files: DataFrame) -> StreamJob:
    """Maintain volume, failure count and success rate per source prefix and UTC upload hour."""
    keys = ["source_prefix", "hour_start"]
    hourly_metrics_df = (
        parse_bundles(files)
        .withColumn("hour_start", date_trunc("hour", "uploaded_at"))
        .groupBy(*keys)
        .agg(
            expr("count_if(reason IS NULL) AS files_processed"),
            expr("count(reason) AS files_failed"),
            expr("100D * count_if(reason IS NULL) / count(*) AS success_rate"),
            expr("sum(octet_length(content)) AS total_bytes"),
        )
    )
    return build_upsert_job(hourly_metrics_df, warehouse, "ingest_quality", keys)

"""Run rollback and compaction of reloaded rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from chartlake import schemas
from chartlake.operators import runs
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.record_sets import RecordSet, summarize_tables, table_counts
from chartlake.operators.versions import VERSION_COUNTS_SCHEMA, latest_with_counts
from chartlake.session import run_in_parallel, create_local_df
from chartlake.sources.warehouse import Warehouse


def delete_runs(warehouse: Warehouse, run_ids: DataFrame) -> None:
    """Delete rows from the clinical tables whose `run_id` appears in `run_ids`."""
    run_ids = broadcast_if_small(run_ids.select("run_id"))
    run_in_parallel(
        warehouse.spark,
        lambda t: warehouse.table(t).delete(run_ids),
        schemas.CLINICAL_TABLES,
    )


def roll_back(warehouse: Warehouse, run_ids: Collection[str] | DataFrame) -> DataFrame:
    """Delete the given runs from the clinical tables and return deleted and remaining row counts.

    Only buckets from the writes that stored those runs are rewritten. Ledger rows and quality
    metrics are retained as an audit trail. An interrupted rollback is safe to retry.
    """
    if not isinstance(run_ids, DataFrame):
        run_ids = create_local_df(
            warehouse.spark, [(run_id,) for run_id in run_ids], "run_id string"
        )
    run_ids = run_ids.select("run_id").distinct()
    counts_before = runs.count_stored_rows(warehouse.clinical())
    delete_runs(warehouse, run_ids)
    return (
        run_ids.join(counts_before, "run_id", "left")
        .unpivot("run_id", list(schemas.CLINICAL_TABLES), "table_name", "rows_deleted")
        .join(table_counts(warehouse.clinical()), "table_name")
        .selectExpr(
            "run_id",
            "table_name",
            "coalesce(rows_deleted, 0) AS rows_deleted",
            "row_count AS rows_remaining",
        )
    )


def compact(warehouse: Warehouse, tables: RecordSet | None = None) -> DataFrame:
    """Rewrite the clinical tables with only the latest row per id and return a per-id report.

    Reads from the warehouse unless `tables` is given. Each id's row and version counts are stored
    on its retained row, so the report only needs a scan of the rewritten tables.
    """
    tables = tables or {
        name: warehouse.table(name).read() for name in schemas.CLINICAL_TABLES
    }

    def compact_table(name: str) -> DataFrame:
        key = schemas.id_column(name)
        table = warehouse.table(name).with_optional(VERSION_COUNTS_SCHEMA)
        table.replace(latest_with_counts(tables[name]), shuffle=False)
        compacted = table.read().filter(f"{key} IS NOT NULL")
        return compacted.selectExpr(
            f"{key} AS resource_id",
            "patient_id",
            *schemas.LINEAGE_COLUMNS,
            "row_count - 1 AS rows_dropped",
            "version_count",
        )

    return summarize_tables(
        run_in_parallel(warehouse.spark, compact_table, tables),
        lambda _, report: report,
    )

"""Jobs that load typed records into the clinical tables and export those tables."""

from collections.abc import Callable, Mapping
from datetime import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from chartlake import schemas
from chartlake.operators import conform, runs
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.record_sets import RecordSet, stamp_lineage
from chartlake.operators.versions import max_row_per_group
from chartlake.plans import ledger
from chartlake.session import checkpoint, run_in_parallel, scratch_table
from chartlake.sources.json_lines import read_json_lines, write_json_lines
from chartlake.sources.table import Table
from chartlake.sources.warehouse import Warehouse


class WriteMode(str, Enum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    TRUNCATE = "truncate"
    IF_EMPTY = "if-empty"


class TableLoadResult(NamedTuple):
    """Result of loading one table: `written`, `skipped` (no records) or `refused` (not empty)."""

    outcome: str
    rows_written: int = 0


class TableNotEmptyError(RuntimeError):
    """Raised when an `IF_EMPTY` load targets non-empty tables. `loads` has every table's result."""

    def __init__(self, loads: Mapping[str, TableLoadResult]):
        non_empty_tables = [
            table for table, result in loads.items() if result.outcome == "refused"
        ]
        super().__init__(
            f"Refused to load tables that are not empty: {', '.join(non_empty_tables)}"
        )
        self.loads = loads


def _load_table(table: Table, rows: DataFrame, mode: WriteMode) -> TableLoadResult:
    if rows.isEmpty():
        return TableLoadResult("skipped")
    if mode is WriteMode.IF_EMPTY and not table.read().isEmpty():
        return TableLoadResult("refused")
    write = table.replace if mode is WriteMode.TRUNCATE else table.append
    return TableLoadResult("written", write(rows))


def load_tables(
    warehouse: Warehouse, records: RecordSet, mode: WriteMode = WriteMode.APPEND
) -> dict[str, TableLoadResult]:
    """Write typed records that have lineage columns, applying `mode` to each table independently.

    A table with no incoming records is left unchanged in every mode.
    """
    results = run_in_parallel(
        warehouse.spark,
        lambda name: _load_table(warehouse.table(name), records[name], WriteMode(mode)),
        records,
    )
    if any(result.outcome == "refused" for result in results.values()):
        raise TableNotEmptyError(results)
    return results


def prepare_valid_batches(
    staged: DataFrame, loaded_at: datetime
) -> dict[str, DataFrame]:
    """Convert valid staged batches to table rows, using `batch_<batch_id>` as the run id."""
    run_id = expr("concat('batch_', batch_id)")
    with_lineage = stamp_lineage(
        conform.filter_valid_batches(staged), run_id, loaded_at
    )
    return {
        table: rows.drop("record_id", "batch_id")
        for table, rows in with_lineage.items()
    }


def upsert(warehouse: Warehouse, name: str, records: DataFrame) -> DataFrame:
    """Upsert records, replacing all stored rows with the same id, and return the upserted rows.

    Records must have lineage columns, and are deduplicated by keeping the highest `record_id` per
    id. Only folders that contain a replaced id are rewritten. The result is committed atomically,
    so an interrupted merge changes nothing.
    """
    key, *value_columns = schemas.CLINICAL_TABLES[name].names
    latest = checkpoint(
        max_row_per_group(records, [key], ["record_id", *value_columns]).drop(
            "record_id"
        )
    )
    warehouse.table(name).delete(broadcast_if_small(latest.select(key)), insert=latest)
    return latest


def load_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    source: str,
    mode: WriteMode = WriteMode.APPEND,
) -> DataFrame:
    """Load each staged batch as a tracked run and return its `batch_id` and ledger row.

    A batch with an invalid record fails its run and loads nothing. All its records are written to
    `refused_records` with their validation errors. Other batches are still loaded.
    """

    def write_records(records: RecordSet) -> RecordSet:
        load_tables(warehouse, records, mode)
        return records

    return _run_tracked_batches(warehouse, staged, source, write_records)


def merge_batches(warehouse: Warehouse, staged: DataFrame, source: str) -> DataFrame:
    """Load staged batches like `load_batches`, but upsert the records by id."""

    def upsert_records(records: RecordSet) -> RecordSet:
        return run_in_parallel(
            warehouse.spark, lambda t: upsert(warehouse, t, records[t]), records
        )

    return _run_tracked_batches(warehouse, staged, source, upsert_records)


def _run_tracked_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    source: str,
    write: Callable[[RecordSet], RecordSet],
) -> DataFrame:
    batches = staged.selectExpr("string(batch_id) AS source_prefix")
    with ledger.tracked_runs(warehouse, batches, source) as started_runs:
        run_lookup = started_runs.selectExpr(
            "bigint(source_prefix) AS batch_id", "run_id"
        )
        validated = scratch_table(conform.validate_records(staged))
        rejected_batches = broadcast_if_small(conform.find_rejected_batches(validated))
        rejected_records = validated.join(rejected_batches, "batch_id", "semi").join(
            run_lookup, "batch_id"
        )
        warehouse.table("refused_records").append(rejected_records)

        accepted = conform.accepted_records(validated, rejected_batches)
        records = {
            table: rows.join(run_lookup, "batch_id") for table, rows in accepted.items()
        }
        counts = runs.count_stored_rows(
            write(stamp_lineage(records, col("run_id"), ledger.utc_now()))
        )
        totals = (
            run_lookup.join(rejected_batches, "batch_id", "left")
            .join(counts, "run_id", "left")
            .withColumnsRenamed(
                {table: f"{table}_count" for table in schemas.CLINICAL_TABLES}
            )
            .withColumn("files_processed", lit(0))
        )
        ledger.complete_runs(warehouse, runs.completions_from_totals(totals))
    ledger_rows = warehouse.ledger()
    return run_lookup.join(ledger_rows, "run_id").select(
        "batch_id", *ledger_rows.columns
    )


def export_tables(tables: RecordSet, folder: str) -> dict[str, DataFrame]:
    """Export each table as JSON Lines to a new `<folder>/<table>` directory and read it back.

    Raises an error if a line violates its schema or a line count differs from the table's row count.
    """
    spark = next(iter(tables.values())).sparkSession

    def export_table(name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        write_json_lines(tables[name], path)
        exported = read_json_lines(spark, path, schemas.CLINICAL_TABLES[name])
        # Hash all columns to force parsing; a count alone would not parse any values.
        line_count, _ = exported.agg(count("*"), bit_xor(xxhash64("*"))).first()
        if line_count != tables[name].count():
            raise OSError(f"{path} does not have as many lines as the table has rows")
        return exported

    return run_in_parallel(spark, export_table, tables)

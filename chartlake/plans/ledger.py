"""Run tracking for a warehouse.

The ledger consists of two append-only tables: run starts and run completions. The current state
is derived by merging them on read, so recording one run never rewrites another.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from chartlake.operators import runs
from chartlake.operators.joins import broadcast_if_small
from chartlake.sources.warehouse import Warehouse


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def runs_with_status(warehouse: Warehouse, status: str) -> DataFrame:
    return warehouse.ledger().filter(col("status") == status)


def start_runs(
    warehouse: Warehouse,
    deliveries: DataFrame,
    source: str,
    max_files: int | None = None,
) -> DataFrame:
    """Register a run for each distinct `source_prefix` and return the new ledger rows."""
    started_runs = broadcast_if_small(
        runs.build_new_runs(deliveries, source, utc_now(), max_files)
    )
    warehouse.table("load_runs").append(started_runs)
    return started_runs


def complete_runs(
    warehouse: Warehouse, completions: DataFrame, completed_at: datetime | None = None
) -> None:
    """Record run completions, superseding any earlier ones. `completed_at` defaults to now."""
    table = warehouse.table("run_completions")
    last_id = table.read().selectExpr("coalesce(max(completion_id), 0)").first()[0]
    audit_columns = {
        "completion_id": monotonically_increasing_id() + (last_id + 1),
        "completed_at": lit(completed_at or utc_now()),
    }
    table.append(completions.withColumns(audit_columns))


def fail_unfinished_runs(
    warehouse: Warehouse, completed_at: datetime | None = None
) -> None:
    """Mark all `running` runs as failed. Must not be called while a load is in progress."""
    unfinished_runs = runs_with_status(warehouse, runs.RUNNING)
    if not unfinished_runs.isEmpty():
        failures = runs.build_failed_completions(
            unfinished_runs, "The run stopped before it finished."
        )
        complete_runs(warehouse, failures, completed_at)


@contextmanager
def tracked_runs(
    warehouse: Warehouse,
    deliveries: DataFrame,
    source: str,
    max_files: int | None = None,
) -> Iterator[DataFrame]:
    """Start runs and yield their ledger rows. If the block raises, mark them failed and re-raise."""
    started_runs = start_runs(warehouse, deliveries, source, max_files)
    try:
        yield started_runs
    except Exception as error:
        complete_runs(
            warehouse,
            runs.build_failed_completions(
                started_runs, f"{type(error).__name__}: {error}"
            ),
        )
        raise

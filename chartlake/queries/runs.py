"""Run ledger queries for starting, completing, listing and rolling back runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import runs
from chartlake.plans import ledger, maintenance
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset
from chartlake.sources.warehouse import Warehouse


def run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a run for each delivery, record its parameters and return the ledger."""
    warehouse = Warehouse.scratch(spark)
    ledger.start_runs(
        warehouse, Dataset(spark, data_dir)["bundle_files"], str(data_dir)
    )
    return warehouse.ledger()


def run_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending completion events and return the ledger with the latest applied per run."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, load_runs=dataset["load_runs"])
    warehouse.table("run_completions").append(dataset["run_completions"])
    return warehouse.ledger()


def run_failure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Mark unfinished runs as failed with zero rows loaded and return the ledger."""
    warehouse = Warehouse.scratch(
        spark, load_runs=Dataset(spark, data_dir)["load_runs"]
    )
    ledger.fail_unfinished_runs(warehouse, as_of)
    return warehouse.ledger()


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent runs with their status, counts and duration."""
    return runs.run_history(Dataset(spark, data_dir)["load_runs"])


def run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows written by failed runs and return the deleted and remaining row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, load_runs=dataset["load_runs"], **dataset.clinical()
    )
    return maintenance.roll_back(
        warehouse, ledger.runs_with_status(warehouse, runs.FAILED)
    )


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's success rate, records per patient and throughput to the QC table."""
    qc_table = Warehouse.scratch(spark).table("qc_summary")
    qc_table.append(
        runs.compute_quality_metrics(Dataset(spark, data_dir)["run_metrics"])
    )
    return qc_table.read()


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported and stored row counts to detect orphaned or missing rows."""
    dataset = Dataset(spark, data_dir)
    return runs.reconcile_row_counts(dataset["load_runs"], dataset.clinical())

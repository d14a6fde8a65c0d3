"""Ingestion of bundle files, with one tracked run per delivery.

An unparseable file is quarantined and its run continues. A record that violates its table schema
fails the entire run, which then loads nothing. Files from all deliveries are parsed together in a
single pass, so the work is distributed across the cluster regardless of delivery size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from chartlake import schemas
from chartlake.operators import runs
from chartlake.operators.bundles import filter_bundle_files, rank_files
from chartlake.operators.flatten import aggregate_load_totals, records_by_file
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.record_sets import stamp_lineage
from chartlake.plans import ledger
from chartlake.plans.maintenance import delete_runs
from chartlake.sources.bundle_tree import list_bundles, read_bundles
from chartlake.sources.storage import Folder
from chartlake.sources.warehouse import Warehouse


class RunFailedError(RuntimeError):
    """Raised when a run loads nothing because a record violates its table schema."""


def ingest_deliveries(
    warehouse: Warehouse, files: DataFrame, source: str, max_files: int | None = None
) -> DataFrame:
    """Ingest a table of files (`object_name`, `source_prefix`, `content`) as one run per prefix.

    Returns the recorded outcome of each run, including the `error_message` of failed runs.
    """
    with ledger.tracked_runs(warehouse, files, source, max_files) as started_runs:
        selected = (
            rank_files(files, ["source_prefix"], max_files) if max_files else files
        )
        _load_files(
            warehouse,
            selected.select("object_name", "source_prefix", "content"),
            started_runs,
        )
    return _get_run_outcomes(warehouse, started_runs)


def ingest_folder(
    warehouse: Warehouse,
    source: str,
    prefix: str = "",
    max_files: int | None = None,
    manifest: DataFrame | None = None,
) -> Row:
    """Ingest the bundles under `source` whose path starts with `prefix` as a single run.

    Pass a `manifest` of `object_name` and `size_bytes`, such as an object store inventory, to skip
    file listing. Returns the run's outcome, or raises `RunFailedError` after recording the failure.
    """
    source_prefix = lit(prefix).alias("source_prefix")
    delivery = warehouse.spark.range(1).select(source_prefix)
    with ledger.tracked_runs(warehouse, delivery, source, max_files) as started_runs:
        if manifest is None:
            manifest = list_bundles(warehouse.spark, source, prefix)
        listing = filter_bundle_files(manifest).filter(
            col("object_name").startswith(prefix)
        )
        selected = rank_files(listing, [], max_files) if max_files else listing
        _load_files(
            warehouse,
            read_bundles(selected, source).select("*", source_prefix),
            started_runs,
        )
    outcomes = _get_run_outcomes(warehouse, started_runs)
    raise_on_failure(outcomes)
    return outcomes.first()


def raise_on_failure(outcomes: DataFrame) -> None:
    if failed_run := outcomes.filter(col("status") == runs.FAILED).first():
        raise RunFailedError(
            f"Run {failed_run.run_id} failed: {failed_run.error_message}"
        )


def recover_interrupted_runs(warehouse: Warehouse, source: str) -> DataFrame:
    """Clean up after an interrupted job and return the successfully loaded prefixes of `source`.

    Runs that are still `running` are marked failed, and the rows of all failed runs are deleted.
    """
    ledger.fail_unfinished_runs(warehouse)
    delete_runs(warehouse, ledger.runs_with_status(warehouse, runs.FAILED))
    successful_runs = ledger.runs_with_status(warehouse, runs.SUCCESS)
    return successful_runs.filter(col("source_bucket") == source).select(
        "source_prefix"
    )


def resume_deliveries(
    warehouse: Warehouse, files: DataFrame, source: str, max_files: int | None = None
) -> DataFrame:
    """Resume an interrupted ingestion so that every delivery is stored exactly once.

    All recovery state comes from the ledger, so this is safe to retry if it is interrupted too.
    Must not run concurrently with another load. Returns the outcomes of the new runs.
    """
    pending = files.join(
        broadcast_if_small(recover_interrupted_runs(warehouse, source)),
        "source_prefix",
        "anti",
    )
    return ingest_deliveries(warehouse, pending, source, max_files)


@contextmanager
def parsed_once(files: DataFrame) -> Iterator[DataFrame]:
    """Materialize `records_by_file` as temporary Parquet so that readers can prune columns."""
    parsed = records_by_file(files)
    with Folder.temporary(files.sparkSession, "parsed") as folder:
        path = f"{folder.path}/files"
        parsed.write.parquet(path)
        yield files.sparkSession.read.schema(parsed.schema).parquet(path)


def _load_files(
    warehouse: Warehouse, files: DataFrame, started_runs: DataFrame
) -> None:
    run_lookup = started_runs.select("source_prefix", "run_id")
    with parsed_once(files.join(run_lookup, "source_prefix")) as parsed:
        totals = broadcast_if_small(aggregate_load_totals(parsed, "run_id"))
        accepted = parsed.join(
            totals.filter("violation IS NULL").select("run_id"), "run_id"
        )
        records = {
            t: accepted.selectExpr("run_id", f"inline({t})")
            for t in schemas.CLINICAL_TABLES
        }
        with_lineage = stamp_lineage(records, col("run_id"), ledger.utc_now())
        quarantined = {"quarantine": parsed.filter("reason IS NOT NULL")}
        # Skip the shuffle, since the files in a task mostly belong to the same run.
        warehouse.append(with_lineage | quarantined, shuffle=False)
    _finalize_runs(warehouse, started_runs, totals)


def _finalize_runs(
    warehouse: Warehouse, started_runs: DataFrame, totals: DataFrame
) -> None:
    # Left join: a delivery with no bundles has no totals, but its run still succeeds.
    run_totals = started_runs.select("run_id", "started_at").join(
        totals, "run_id", "left"
    )
    ledger.complete_runs(warehouse, runs.completions_from_totals(run_totals))
    metrics = runs.quality_metrics_from_totals(
        run_totals.filter("violation IS NULL"), ledger.utc_now()
    )
    warehouse.table("qc_summary").append(metrics)


def _get_run_outcomes(warehouse: Warehouse, started_runs: DataFrame) -> DataFrame:
    ledger_rows = warehouse.ledger().join(
        started_runs.select("run_id"), "run_id", "semi"
    )
    return runs.run_outcomes(ledger_rows, warehouse["qc_summary"])

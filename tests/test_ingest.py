"""Tests for bundle ingestion: table loads, the run ledger, quality metrics and failure recovery."""

import json
import re

import pytest

from chartlake import schemas
from chartlake.plans import ingest, ledger, maintenance, reports
from chartlake.queries import AS_OF
from chartlake.session import create_local_df
from chartlake.sources import bundle_tree
from chartlake.sources.bundle_tree import list_bundles, read_bundles
from chartlake.sources.table import Table
from tests import by_hand
from tests.awkward import CONDITION, OBSERVATION, PATIENT, make_bundle
from tests.support import Snapshot, assert_same_rows, column, make_df, collect_rows

RUN_ID_PATTERN = re.compile(r"\d{8}_\d{6}_[0-9a-f]{8}")
VALID_BUNDLE = make_bundle(PATIENT, CONDITION, OBSERVATION, OBSERVATION)
INVALID_BUNDLE = make_bundle(PATIENT | {"birthDate": "2020-05"})


class Killed(BaseException):
    """Simulates a kill signal, which terminates a job before it can record its failure."""


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def make_bundle_files(spark, **contents):
    rows = (
        {"object_name": f"{prefix}/1.json", "source_prefix": prefix, "content": content}
        for prefix, content in contents.items()
    )
    return make_df(spark, "bundle_files", rows)


def count_clinical_rows(warehouse):
    return [df.count() for df in warehouse.clinical().values()]


def inject_append_failure(monkeypatch, schema, error):
    original_append = Table.append

    def failing_append(table, *args):
        if table.schema == schema:
            raise error
        return original_append(table, *args)

    monkeypatch.setattr(Table, "append", failing_append)


def test_reports_status_and_metrics_per_delivery(snapshot):
    def safe_divide(dividend, divisor):
        return dividend / divisor if divisor else 0.0

    expected = []
    for prefix, delivery in by_hand.summarize_deliveries(
        snapshot["bundle_files"]
    ).items():
        patients, conditions, observations = map(
            delivery.count, schemas.CLINICAL_TABLES
        )
        metrics = {
            "files_processed": delivery.processed,
            "files_failed": delivery.failed,
            "patients_loaded": patients,
            "conditions_loaded": conditions,
            "observations_loaded": observations,
            "success_rate": safe_divide(
                100 * delivery.processed, delivery.processed + delivery.failed
            ),
            "conditions_per_patient": safe_divide(conditions, patients),
            "observations_per_patient": safe_divide(observations, patients),
            "observation_date_min": min(delivery.times, default=None),
            "observation_date_max": max(delivery.times, default=None),
        }
        status = "success" if delivery.is_valid else "failed"
        if status == "failed":
            metrics = {
                name: 0 if name.endswith(("processed", "loaded")) else None
                for name in metrics
            }
        expected.append({"source_prefix": prefix, "status": status} | metrics)

    result = snapshot.query("ingest_bundles")
    run_ids = {row.pop("run_id") for row in result}
    assert len(run_ids) == len(result) and all(map(RUN_ID_PATTERN.fullmatch, run_ids))
    assert_same_rows(result, expected)


def test_reports_totals_and_date_range_per_delivery(snapshot):
    deliveries = by_hand.summarize_deliveries(
        by_hand.filter_json_files(snapshot["bundle_files"])
    ).items()
    expected_totals = [
        {
            "source_prefix": prefix,
            "files_processed": d.processed,
            "files_failed": d.failed,
        }
        | {f"{table}_count": d.count(table) for table in schemas.CLINICAL_TABLES}
        for prefix, d in deliveries
    ]
    expected_ranges = [
        {"source_prefix": prefix}
        | {
            f"observation_date_{agg.__name__}": agg(d.times, default=None)
            for agg in (min, max)
        }
        for prefix, d in deliveries
    ]
    assert_same_rows(snapshot.query("run_totals"), expected_totals)
    assert_same_rows(snapshot.query("observation_date_range"), expected_ranges)


def test_starts_one_run_per_source_prefix(snapshot):
    started_runs = snapshot.query("run_start")
    prefixes = {file["source_prefix"] for file in snapshot["bundle_files"]}
    assert sorted(run["source_prefix"] for run in started_runs) == sorted(prefixes)
    for run in started_runs:
        assert (run["status"], run["completed_at"]) == ("running", None)
        assert run["run_id"].startswith(f"{run['started_at']:%Y%m%d_%H%M%S}_")
        source = {name: run[name] for name in ("source_bucket", "source_prefix")}
        assert json.loads(run["parameters"]) == source | {"max_files": None}


def test_bundles_to_reports(spark, snapshot, tmp_path):
    tables = {table: [] for table in schemas.CLINICAL_TABLES}
    for delivery in by_hand.summarize_deliveries(snapshot["bundle_files"]).values():
        for table, record in delivery.records if delivery.is_valid else []:
            tables[table].append(by_hand.typed_record(table, record))
    expected = Snapshot.of(spark, tmp_path, **tables).expected("patient_risk_cohort")
    assert snapshot.query("bundles_to_reports") == expected


def test_publish_overwrites_previous_reports(spark, warehouse):
    for expected_count in (1, 2):
        warehouse.append({"patients": make_df(spark, "patients", [{}])})
        published = reports.publish_reports(warehouse, AS_OF)
        assert column(published["patient_demographics"], "patient_count") == [
            expected_count
        ]
    assert list(published) == list(reports.REPORTS)


def test_lists_json_files_recursively_and_reads_full_content(spark, tmp_path):
    json_files = {
        "a.json": "{\n}",
        "s/deep er/_b.json": "é",
        "s/.c*[1]:%.json": "",
        "s2.json": "1",
    }
    root = write_files(
        tmp_path, json_files | {"d.JSON": "{}", "e.json.tmp": "{}", "f.json/g": "{}"}
    )
    files_df = read_bundles(list_bundles(spark, root), root)
    expected = [
        (name, len(content.encode()), content, None)
        for name, content in json_files.items()
    ]
    assert sorted(files_df.collect()) == sorted(expected)
    assert column(list_bundles(spark, root, "s/de"), "object_name") == [
        "s/deep er/_b.json"
    ]
    assert list_bundles(spark, root, "nowhere/").isEmpty()


def test_lists_flat_directory_in_bounded_batches(spark, tmp_path, monkeypatch):
    files = {f"{n}.json": "" for n in range(250)}
    df_class = type(spark.range(0))
    map_in_arrow = type(spark.range(0)).mapInArrow

    def drop_oversized_batches(df, func, schema):
        return map_in_arrow(
            df, lambda batches: (b for b in func(batches) if len(b) <= 99), schema
        )

    monkeypatch.setattr(bundle_tree, "LISTING_BATCH", 99)
    monkeypatch.setattr(df_class, "mapInArrow", drop_oversized_batches)
    listing_df = list_bundles(spark, write_files(tmp_path, files))
    assert sorted(column(listing_df, "object_name")) == sorted(files)


def test_persistent_read_error_fails_only_affected_file(spark, warehouse, tmp_path):
    root = write_files(
        tmp_path / "in",
        {"1.json": VALID_BUNDLE, "2.json/is a folder": "", "3.json": VALID_BUNDLE},
    )
    manifest_rows = [("1.json", 9), ("2.json", 9)]
    manifest_df = create_local_df(
        spark, manifest_rows, "object_name string, size_bytes long"
    )
    run = ingest.ingest_folder(warehouse, root, manifest=manifest_df)
    assert (run.status, run.files_processed, run.files_failed) == ("success", 1, 1)
    assert "directory" in warehouse["quarantine"].first().reason


def test_ingest_folder_writes_lineage_quarantine_and_quality_metrics(
    warehouse, tmp_path
):
    # Deliberately corrupted files. d/5.json is also invalid, but max_files excludes it.
    corrupt_files = {"d/2.json": "", "d/3.json": b"\xff", "d/4.json": VALID_BUNDLE[:-9]}
    root = write_files(
        tmp_path / "in",
        corrupt_files
        | {"d/1.json": VALID_BUNDLE, "d/5.json": INVALID_BUNDLE, "e.json": ""},
    )
    run = ingest.ingest_folder(warehouse, root, "d/", max_files=4)

    assert (run.status, run.files_processed, run.files_failed) == ("success", 1, 3)
    [ledger_entry], [qc_summary] = collect_rows(warehouse.ledger()), collect_rows(
        warehouse["qc_summary"]
    )
    assert json.loads(ledger_entry["parameters"])["max_files"] == 4
    assert (
        qc_summary["records_per_second"]
        == 4 / qc_summary["processing_duration_seconds"]
    )
    quarantined = {
        row["object_name"]: row["content"]
        for row in collect_rows(warehouse["quarantine"])
    }
    assert quarantined == corrupt_files | {"d/3.json": None}

    source_records = by_hand.records({"content": VALID_BUNDLE})
    for table, df in warehouse.clinical().items():
        stored_rows = collect_rows(df)
        for row in stored_rows:
            assert row.pop("run_id") == run.run_id
            assert (
                ledger_entry["started_at"]
                <= row.pop("loaded_at")
                <= ledger_entry["completed_at"]
            )
        assert stored_rows == [
            by_hand.typed_record(name, r) for name, r in source_records if name == table
        ]


def test_invalid_record_fails_run(warehouse, tmp_path):
    root = write_files(
        tmp_path / "in", {"1.json": VALID_BUNDLE, "2.json": INVALID_BUNDLE}
    )
    with pytest.raises(
        ingest.RunFailedError, match="patients.birth_date is invalid in 2.json"
    ):
        ingest.ingest_folder(warehouse, root)
    [ledger_entry] = collect_rows(warehouse.ledger())
    assert (ledger_entry["status"], ledger_entry["files_processed"]) == ("failed", 0)
    assert (
        count_clinical_rows(warehouse) == [0, 0, 0]
        and warehouse["qc_summary"].isEmpty()
    )


def test_qc_write_error_marks_run_failed_and_propagates(spark, warehouse, monkeypatch):
    inject_append_failure(monkeypatch, schemas.QC_SUMMARY, OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        ingest.ingest_deliveries(
            warehouse, make_bundle_files(spark, a=VALID_BUNDLE), "store"
        )
    [ledger_entry] = collect_rows(warehouse.ledger())
    assert (ledger_entry["status"], ledger_entry["patients_loaded"]) == ("failed", 0)
    assert "disk full" in ledger_entry["error_message"]


def test_interrupted_ingestion_resumes_without_data_loss_or_duplicates(
    spark, warehouse
):
    ingest.ingest_deliveries(
        warehouse, make_bundle_files(spark, a=VALID_BUNDLE), "store"
    )
    files_df = make_bundle_files(
        spark, a=VALID_BUNDLE, b=VALID_BUNDLE, c=INVALID_BUNDLE
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Killed):
        inject_append_failure(patch, schemas.OBSERVATIONS, Killed)
        ingest.resume_deliveries(warehouse, files_df, "store")
    assert count_clinical_rows(warehouse) == [2, 2, 2]
    assert ledger.runs_with_status(warehouse, "running").count() == 2

    runs_df = ingest.resume_deliveries(warehouse, files_df, "store")
    assert dict(runs_df.select("source_prefix", "status").collect()) == {
        "b": "success",
        "c": "failed",
    }
    assert count_clinical_rows(warehouse) == [2, 2, 4]
    assert ledger.runs_with_status(warehouse, "running").isEmpty()


def test_rollback_preserves_other_runs_and_ledger(spark, warehouse):
    runs_df = ingest.ingest_deliveries(
        warehouse, make_bundle_files(spark, a=VALID_BUNDLE, b=VALID_BUNDLE), "store"
    )
    retained_run_id, rollback_run_id = column(runs_df, "run_id")
    for expected_deleted in ([1, 1, 2], [0, 0, 0]):
        assert (
            sorted(
                column(
                    maintenance.roll_back(warehouse, [rollback_run_id]), "rows_deleted"
                )
            )
            == expected_deleted
        )
    assert column(warehouse["observations"], "run_id") == [
        retained_run_id,
        retained_run_id,
    ]
    assert warehouse.ledger().count() == warehouse["qc_summary"].count() == 2

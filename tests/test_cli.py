"""End-to-end CLI tests, from input files to reports."""

import json

import pyarrow.parquet as pq
import pytest

from chartlake.cli import main
from tests.awkward import CONDITION, PATIENT, make_bundle
from tests.support import make_arrow_table, column, collect_rows


@pytest.fixture
def run(warehouse, monkeypatch, capsys):
    monkeypatch.setenv("CHARTLAKE_DESTINATION", warehouse.root)

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def parquet(path, table, rows):
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def test_ingest_report_and_roll_back(run, warehouse, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    for name in ("a.json", "b.json"):
        (tmp_path / "in" / name).write_text(make_bundle(PATIENT, CONDITION))
    monkeypatch.setenv("CHARTLAKE_SOURCE", str(tmp_path / "in"))
    monkeypatch.setenv("CHARTLAKE_MAX_FILES", "1")

    result = json.loads(run("ingest"))
    assert (result["status"], result["patients_loaded"]) == ("success", 1)
    assert "Nothing to do" in run("ingest", "--resume")
    assert result["run_id"] in run("history")
    assert "|conditions  |1 " in run("counts")
    assert "Ashby" in run(
        "sql", "SELECT city FROM patients JOIN load_runs USING (run_id)"
    )
    assert run("query", "run_reconciliation", warehouse.root).count("match") == 3

    run(
        "report",
        "patient_risk_cohort",
        "--as-of",
        "2030-01-01",
        "--output",
        tmp_path / "out",
    )
    [patient] = pq.read_table(tmp_path / "out").to_pylist()
    assert (patient["age"], patient["conditions"]) == (80, ["Cough"])

    run("rollback", result["run_id"])
    assert warehouse["patients"].isEmpty()
    assert run("unused").count("/bucket=") == 2


def test_failed_run_sets_exit_status(run, tmp_path):
    file = {"object_name": "d/a.json", "source_prefix": "d/"}
    file["content"] = make_bundle(PATIENT | {"id": None})
    source_path = parquet(tmp_path / "files.parquet", "bundle_files", [file])
    assert "patient_id is missing" in run(
        "ingest-packed", "--source", source_path, status=1
    )


def test_load_merge_and_export(run, warehouse, tmp_path):
    record = {"record_id": 1, "batch_id": 7, "table_name": "patients"}
    record["payload"] = '{"patient_id": "a"}'
    staged_path = parquet(tmp_path / "staged.parquet", "staged_records", [record])

    assert "success" in run("load", staged_path)
    [load_run_id] = column(warehouse["patients"], "run_id")
    assert "not empty" in run("load", staged_path, "--mode", "if-empty", status=1)
    run("merge", staged_path)
    [merge_run_id] = column(warehouse["patients"], "run_id")
    assert merge_run_id != load_run_id and merge_run_id in run("history")
    run("export", tmp_path / "export")
    assert any(
        merge_run_id in file.read_text()
        for file in tmp_path.glob("export/patients/*.json")
    )

    # This deliberately malformed file is treated as a separate batch and rejected.
    (tmp_path / "export/patients/broken.json").write_text(
        '{"patient_id": "b"}\n{"patient_id"\n'
    )
    assert "malformed" in run("load", tmp_path / "export", "--lines", status=1)
    assert column(warehouse["patients"], "patient_id") == ["a", "a"]
    error_counts = {
        r["payload"]: len(r["problems"])
        for r in collect_rows(warehouse["refused_records"])
    }
    assert error_counts == {'{"patient_id": "b"}': 0, '{"patient_id"': 1}

    run("rollback", merge_run_id)
    assert column(warehouse["patients"], "patient_id") == ["a"]
    assert "malformed" in run("merge", tmp_path / "export", "--lines", status=1)
    assert "unknown_run" not in run("query", "run_reconciliation", warehouse.root)


def test_ingest_requires_source(run):
    with pytest.raises(SystemExit):
        run("ingest")

"""Test streaming jobs with late-arriving data, restarts and crashes."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from chartlake import schemas, session
from chartlake.plans import load, maintenance
from chartlake.queries import AS_OF
from chartlake.sources.table import Table, bucket_of
from chartlake.streaming.catalog import build_job
from chartlake.streaming.jobs import StreamJob
from chartlake.streaming.measurements import latest_vitals
from chartlake.streaming.replay import replay
from tests import by_hand
from tests.awkward import CONDITION, OBSERVATION, PATIENT, make_bundle
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    column,
    make_df,
    collect_rows,
    settings,
    utc,
)


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Write input rows, restart a job from its checkpoint, and return its result."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    for table in schemas.INPUT_TABLES:
        (input_dir / table).mkdir(parents=True)

    def write_and_run(job_name, **tables):
        for table, rows in tables.items():
            pq.write_table(
                make_arrow_table(table, rows),
                input_dir / table / f"{next(file_counter)}.parquet",
            )
        job = build_job(job_name, warehouse, str(input_dir), AS_OF)
        job.catch_up()
        return job.result()

    return write_and_run


@pytest.fixture
def crash(arrive):
    """Like `arrive`, but fail the job just after it appends to a table with the given column."""

    def run_with_failure(job_name, trigger_column, **tables):
        original_append = Table.append

        def append_then_fail(table, *args):
            original_append(table, *args)
            if trigger_column in table.schema.names:
                raise OSError("executor lost")

        expect_failure = pytest.raises(StreamingQueryException, match="executor lost")
        with pytest.MonkeyPatch.context() as patch, expect_failure:
            patch.setattr(Table, "append", append_then_fail)
            arrive(job_name, **tables)

    return run_with_failure


def test_ingestion_outcome_per_file(snapshot):
    expected = []
    for file in by_hand.filter_json_files(snapshot["bundle_files"]):
        [summary] = by_hand.summarize_deliveries([file]).values()
        outcome = (
            "failed" if summary.failed else "loaded" if summary.is_valid else "rejected"
        )
        expected.append(
            {"object_name": file["object_name"], "outcome": outcome}
            | {
                f"{t[:-1]}_rows": summary.count(t) * (outcome == "loaded")
                for t in schemas.CLINICAL_TABLES
            }
        )
    assert_same_rows(snapshot.query("stream_ingest_bundles"), expected)


def test_hourly_ingestion_quality(snapshot):
    hourly_files = defaultdict(list)
    for file in by_hand.filter_json_files(snapshot["bundle_files"]):
        hour = file["uploaded_at"].replace(minute=0, second=0, microsecond=0)
        hourly_files[file["source_prefix"], hour].append(file)
    expected = []
    for (prefix, hour), files in hourly_files.items():
        failed_count = sum(by_hand.parse_entries(file) is None for file in files)
        expected.append(
            {
                "source_prefix": prefix,
                "hour_start": hour,
                "files_processed": len(files) - failed_count,
                "files_failed": failed_count,
                "success_rate": 100 * (len(files) - failed_count) / len(files),
                "total_bytes": sum(len(file["content"].encode()) for file in files),
            }
        )
    assert_same_rows(snapshot.query("stream_ingest_quality"), expected)


def test_lab_alerts(snapshot):
    baselines = {
        (row["code"], row["baseline_name"], row["baseline_unit"]): row
        for row in snapshot.sql("FROM baselines WHERE std_val > 0 AND code IS NOT NULL")
    }
    expected = []
    for row in snapshot["staged_records"]:
        if row["table_name"] != "observations" or by_hand.validate_staged_row(row):
            continue
        lab = by_hand.typed_record("observations", by_hand.parse_object(row["payload"]))
        baseline = baselines.get((lab["code"], lab["code_display"], lab["value_unit"]))
        if (
            baseline
            and lab["category"] == "laboratory"
            and lab["value_quantity"] is not None
        ):
            z = (lab["value_quantity"] - baseline["mean_val"]) / baseline["std_val"]
            if abs(z) > 2:
                expected.append(
                    {"record_id": row["record_id"]}
                    | {
                        name: lab[name]
                        for name in ("observation_id", "patient_id", "code")
                    }
                    | {"value": lab["value_quantity"], "z_score": z}
                    | {"flag": "HIGH" if z > 0 else "LOW"}
                )
    assert_same_rows(snapshot.query("stream_lab_alerts"), expected)


def test_files_load_exactly_once_after_crash(warehouse, arrive, crash):
    # The second and third files are deliberately invalid.
    contents = [
        make_bundle(PATIENT, CONDITION, OBSERVATION),
        "{",
        make_bundle(PATIENT | {"id": None}),
    ]
    files = [{"object_name": f"{n}.json", "content": c} for n, c in enumerate(contents)]
    crash("ingest_bundles", "birth_date", bundle_files=files)
    result = arrive(
        "ingest_bundles", bundle_files=[files[0] | {"object_name": "again.json"}]
    )

    assert sorted(result.collect()) == [
        ("0.json", "loaded", 1, 1, 1),
        ("1.json", "failed", 0, 0, 0),
        ("2.json", "rejected", 0, 0, 0),
        ("again.json", "loaded", 1, 1, 1),
    ]
    quarantined = collect_rows(warehouse["quarantine"])
    assert sorted(row["content"] for row in quarantined if row["reason"]) == sorted(
        contents[1:]
    )
    ledger_counts = dict(
        warehouse.ledger().select("run_id", "patients_loaded").collect()
    )
    assert ledger_counts == Counter(column(warehouse["patients"], "run_id"))
    assert sorted(column(warehouse["qc_summary"], "files_failed")) == [0, 2]


def test_redelivered_reading_is_deduplicated_after_crash(arrive, crash):
    reading = {
        "observation_id": "o",
        "category": "vital-signs",
        "effective_date": utc(2019, 1, 1),
    }
    original, corrected = (
        reading | {"value_quantity": value} for value in (60.0, 80.0)
    )
    crash("daily_vitals", "day", observations=[original])
    [daily_stats] = collect_rows(
        arrive("daily_vitals", observations=[original, corrected])
    )
    assert (daily_stats["reading_count"], daily_stats["avg_value"]) == (2, 70.0)


def test_older_load_does_not_overwrite_newer_load(arrive):
    for status, year in (("resolved", 2025), ("active", 2024)):
        row = {
            "condition_id": "c",
            "clinical_status": status,
            "loaded_at": utc(year, 1, 1),
        }
        current = arrive("current_conditions", conditions=[row])
        assert column(current, "clinical_status") == ["resolved"]


def test_late_observation_merges_two_visit_sessions(arrive, crash):
    def make_observations(*hours):
        return [
            {"effective_date": utc(2024, 1, 1) + timedelta(hours=hour)}
            for hour in hours
        ]

    assert column(
        arrive("visit_sessions", observations=make_observations(0, 12)), "row_count"
    ) == [1, 1]
    crash("visit_sessions", "visit_end", observations=make_observations(6))
    visits = arrive("visit_sessions", observations=make_observations(18.001)).orderBy(
        "visit_start"
    )
    assert column(visits, "row_count") == [3, 1]


def test_risk_tiers_update_from_patient_and_condition_streams(arrive, crash):
    def run_risk_tiers(**tables):
        return dict(
            arrive("risk_tiers", **tables).select("patient_id", "risk_tier").collect()
        )

    newer_load = {"loaded_at": utc(2025, 1, 9)}
    patients = [{"patient_id": pid, "birth_date": date(1950, 1, 1)} for pid in "ab"]
    conditions = [
        {
            "condition_id": code,
            "patient_id": "a",
            "code": code,
            "clinical_status": "active",
        }
        for code in "12345"
    ]
    assert run_risk_tiers(conditions=conditions) == {}
    assert run_risk_tiers(patients=patients) == {"a": "HIGH", "b": "LOW"}
    crash(
        "risk_tiers",
        "condition_id",
        conditions=[conditions[0] | newer_load | {"patient_id": "b"}],
    )
    assert run_risk_tiers(patients=[patients[1] | newer_load | {"deceased": True}]) == {
        "a": "MEDIUM"
    }


def test_compaction_and_upsert_preserve_source_file_lineage(spark, warehouse, arrive):
    content = make_bundle(
        PATIENT, CONDITION, OBSERVATION, OBSERVATION | {"id": "other"}
    )
    arrive(
        "ingest_bundles", bundle_files=[{"object_name": "a.json", "content": content}]
    )
    maintenance.compact(warehouse)
    assert arrive("ingest_bundles").collect() == [("a.json", "loaded", 1, 1, 2)]
    corrected = make_df(spark, "observations", [{"observation_id": "other"}])
    load.upsert(warehouse, "observations", corrected.selectExpr("*", "1 AS record_id"))
    assert arrive("ingest_bundles").collect() == [("a.json", "loaded", 1, 1, 1)]


@pytest.mark.parametrize(
    ("job_name", "tables"),
    [("visit_sessions", ["observations"]), ("risk_tiers", ["patients", "conditions"])],
)
def test_single_patient_batch_reads_one_bucket(arrive, monkeypatch, job_name, tables):
    rows = [
        {"patient_id": str(n), "effective_date": utc(2024, 1, 1)} for n in range(100)
    ]
    arrive(job_name, **dict.fromkeys(tables, rows))
    original_scan, bucket_counts = Table._scan, []

    def counting_scan(table, folders):
        bucket_counts.append(len(set(map(bucket_of, folders))))
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "_scan", counting_scan)
    result = arrive(job_name, **dict.fromkeys(tables, rows[:1]))
    *batch_bucket_counts, result_bucket_count = bucket_counts
    assert (
        set(batch_bucket_counts) == {1}
        and result_bucket_count == 8
        and result.count() == 100
    )


def test_conditions_batch_writes_one_file_per_bucket(arrive):
    current = arrive("current_conditions", conditions=[{"code": "c"}] * 400)
    assert (current.count(), len(current.inputFiles())) == (400, 8)


def test_each_vitals_batch_writes_one_file_per_bucket(arrive):
    keys = [{"patient_id": str(n), "code": code} for n in range(100) for code in "abcd"]
    for batch_count, year in enumerate((2024, 2023), 1):
        reading = {"category": "vital-signs", "effective_date": utc(year, 1, 1)}
        readings = [key | reading | {"value_quantity": float(year)} for key in keys]
        latest = arrive("latest_vitals", observations=readings)
        assert column(latest, "value_quantity") == [2024.0] * 400
        assert len(latest.inputFiles()) == 8 * batch_count


def make_vitals(patient_ids, year):
    reading = {
        "code": "a",
        "category": "vital-signs",
        "effective_date": utc(year, 1, 1),
    }
    return [
        reading | {"patient_id": str(pid), "value_quantity": float(year)}
        for pid in patient_ids
    ]


@pytest.mark.parametrize(
    ("rows_per_task", "stores_per_core"), [(1000, 1), (10, 2), (1, 3)]
)
def test_replay_scales_state_store_count_with_input_rows(
    spark, warehouse, tmp_path, monkeypatch, rows_per_task, stores_per_core
):
    cores = spark.sparkContext.defaultParallelism
    partitions_key = "spark.sql.shuffle.partitions"
    patient_ids = range(10 * cores)
    readings = make_df(
        spark,
        "observations",
        make_vitals(patient_ids, 2024) + make_vitals(patient_ids, 2023),
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    with settings(spark, {partitions_key: str(3 * cores)}):
        latest = replay(latest_vitals, warehouse, observations=readings)
        assert spark.conf.get(partitions_key) == str(3 * cores)
    state_stores = list(
        tmp_path.glob("warehouse/progress/latest_vitals/state/0/[0-9]*")
    )
    assert len(state_stores) == stores_per_core * cores
    assert column(latest, "value_quantity") == [2024.0] * len(patient_ids)


def test_only_long_running_jobs_use_changelog_checkpointing(arrive, tmp_path):
    def list_state_versions(extension):
        state_dir = tmp_path / "warehouse/progress/latest_vitals/state/0/0"
        return sorted(int(file.stem) for file in state_dir.glob(f"*.{extension}"))

    def stop_when_idle(query):
        query.processAllAvailable()
        query.stop()

    arrive("latest_vitals", observations=make_vitals("ab", 2023))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "catch_up", lambda job: job.follow("1 second"))
        patch.setattr(StreamingQuery, "awaitTermination", stop_when_idle)
        arrive("latest_vitals", observations=make_vitals("b", 2024))
    latest = arrive("latest_vitals", observations=make_vitals("abc", 2022)).orderBy(
        "patient_id"
    )
    assert column(latest, "value_quantity") == [2023.0, 2024.0, 2022.0]
    assert (list_state_versions("zip"), list_state_versions("changelog")) == (
        [1, 3],
        [2],
    )

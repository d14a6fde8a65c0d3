"""Tests for flat record validation, write modes, upserts, compaction and export."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from chartlake import schemas
from chartlake.operators import conform, record_sets
from chartlake.plans import load, maintenance
from chartlake.plans.load import TableLoadResult, TableNotEmptyError, WriteMode
from chartlake.queries import AS_OF
from chartlake.queries.loads import table_counts
from chartlake.sources.dataset import Dataset
from chartlake.sources.json_lines import write_json_lines
from chartlake.sources.warehouse import RUN_BUCKETS
from tests import by_hand
from tests.support import assert_same_rows, column, make_df, collect_rows


def get_stored_rows(snapshot):
    return {table: snapshot[table] for table in schemas.CLINICAL_TABLES}


def staged(snapshot, run_id_template="batch_{batch_id}"):
    tables = {table: [] for table in schemas.CLINICAL_TABLES}
    for row, record in by_hand.valid_batch_records(snapshot["staged_records"]):
        lineage = {"run_id": run_id_template.format(**row), "loaded_at": AS_OF}
        tables[row["table_name"]].append(record | lineage)
    return tables


def get_stored_and_staged_rows(snapshot):
    staged_rows = staged(snapshot)
    return {
        table: rows + staged_rows[table]
        for table, rows in get_stored_rows(snapshot).items()
    }


def summarize_by_run(tables):
    groups = defaultdict(list)
    for table, rows in tables.items():
        for row in rows:
            groups[table, row["run_id"]].append(row)
    return [
        {
            "table_name": table,
            "run_id": run_id,
            "row_count": len(rows),
            "id_count": len({row[schemas.id_column(table)] for row in rows}),
            "last_loaded_at": max(row["loaded_at"] for row in rows),
        }
        for (table, run_id), rows in groups.items()
    ]


def test_reports_schema_violations(snapshot):
    expected = [
        {
            "record_id": row["record_id"],
            "column_name": name,
            "batch_id": row["batch_id"],
            "table_name": row["table_name"],
            "problem": error,
        }
        for row in snapshot["staged_records"]
        for name, error in by_hand.validate_staged_row(row).items()
    ]
    assert_same_rows(snapshot.query("conform_schema"), expected)


def test_double_overflow_is_accepted_as_infinity(spark):
    payload_template = (
        '{"observation_id": "o", "patient_id": "p", "value_quantity": %s}'
    )
    raw_values = ["1e999", '"1e999"', "-1e999", '"Infinity"']
    records = [
        {"table_name": "observations", "payload": payload_template % value}
        for value in raw_values
    ]
    valid_df = conform.valid_records(
        make_df(spark, "staged_records", records), "observations"
    )
    assert column(valid_df, "value_quantity") == [math.inf, math.inf, -math.inf]


def test_adds_lineage_columns(snapshot):
    expected = [
        {"table_name": table, "resource_id": row[schemas.id_column(table)]}
        | {key: row[key] for key in ("patient_id", *schemas.LINEAGE_COLUMNS)}
        for table, rows in staged(snapshot).items()
        for row in rows
    ]
    assert_same_rows(snapshot.query("stamp_lineage"), expected)


def test_merge_record_sets_preserves_all_columns(snapshot):
    null_row = {
        name: None
        for schema in schemas.CLINICAL_TABLES.values()
        for name in schema.names
    }
    tables = get_stored_and_staged_rows(snapshot).items()
    expected = [
        {"table_name": table} | null_row | row for table, rows in tables for row in rows
    ]
    assert_same_rows(snapshot.query("merge_record_sets"), expected)


def test_each_batch_is_loaded_or_rejected_as_separate_run(snapshot):
    batches, expected = defaultdict(list), []
    for row in snapshot["staged_records"]:
        batches[row["batch_id"]].append(row)
    for batch_id, rows in batches.items():
        error_count = sum(len(by_hand.validate_staged_row(row)) for row in rows)
        loaded_counts = Counter(row["table_name"] for row in rows if not error_count)
        expected.append(
            {"batch_id": batch_id, "status": "failed" if error_count else "success"}
            | {
                f"{table}_loaded": loaded_counts[table]
                for table in schemas.CLINICAL_TABLES
            }
            | {
                "rows_stored": loaded_counts.total(),
                "records_refused": len(rows) - loaded_counts.total(),
            }
            | {"problem_count": error_count}
        )
    result = snapshot.query("ingest_flat_batches")
    assert len({row.pop("run_id") for row in result}) == len(result)
    assert all(
        bool(row.pop("error_message")) == (row["status"] == "failed") for row in result
    )
    assert_same_rows(result, expected)


def test_many_runs_share_fixed_number_of_buckets(spark, warehouse):
    patients_df = make_df(
        spark, "patients", ({"run_id": f"batch_{n}"} for n in range(10_000))
    )
    load.load_tables(warehouse, {"patients": patients_df})
    dirs_before = warehouse.table("patients").version().folders
    assert (
        sum(column(maintenance.roll_back(warehouse, ["batch_7"]), "rows_remaining"))
        == 9_999
    )
    dirs_after = warehouse.table("patients").version().folders
    assert (
        len(dirs_before) == len(dirs_after) == RUN_BUCKETS
        and len(set(dirs_before) - set(dirs_after)) == 1
    )


def test_append(snapshot):
    assert_same_rows(
        snapshot.query("sink_append"),
        summarize_by_run(get_stored_and_staged_rows(snapshot)),
    )


def test_truncate(snapshot):
    reloaded = staged(snapshot, "reload_all")
    reloaded["patients"] = staged(snapshot, "reload_patients")["patients"]
    expected = summarize_by_run(
        {
            table: reloaded[table] or existing
            for table, existing in get_stored_rows(snapshot).items()
        }
    )
    for row in expected:
        del row["last_loaded_at"]
    assert_same_rows(snapshot.query("sink_truncate"), expected)


def test_write_if_empty(snapshot):
    row_counts = Counter(patients=len(snapshot["patients"]))
    expected = []
    for attempt in (1, 2):
        for table, rows in staged(snapshot).items():
            outcome = (
                "skipped" if not rows else "refused" if row_counts[table] else "written"
            )
            rows_written = len(rows) if outcome == "written" else 0
            row_counts[table] += rows_written
            expected.append(
                {"attempt": attempt, "table_name": table, "outcome": outcome}
                | {"rows_written": rows_written, "rows_after": row_counts[table]}
            )
    assert_same_rows(snapshot.query("sink_if_empty"), expected)


def test_upsert(snapshot):
    latest_by_id = {
        row["observation_id"]: row for row in staged(snapshot, "merge")["observations"]
    }
    unmatched_rows = [
        row
        for row in snapshot["observations"]
        if row["observation_id"] not in latest_by_id
    ]
    assert_same_rows(
        snapshot.query("upsert_observations"),
        [*unmatched_rows, *latest_by_id.values()],
        0,
    )


def test_export_round_trips_all_tables(spark, snapshot, tmp_path):
    exported = load.export_tables(
        Dataset(spark, snapshot.folder).clinical(), str(tmp_path)
    )
    assert list(exported) == list(schemas.CLINICAL_TABLES)
    for table, df in exported.items():
        assert sorted(map(str, collect_rows(df))) == sorted(map(str, snapshot[table]))


def test_export_raises_on_missing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        load, "write_json_lines", lambda df, path: write_json_lines(df.limit(1), path)
    )
    with pytest.raises(OSError, match="conditions"):
        load.export_tables(
            {"conditions": make_df(spark, "conditions", [{}, {}])}, str(tmp_path)
        )


def test_missing_tables_count_as_empty(spark, warehouse):
    warehouse.append({"conditions": make_df(spark, "conditions", [{}, {}])})
    counts = dict(table_counts(spark, warehouse.root).collect())
    assert counts == {"patients": 0, "conditions": 2, "observations": 0}


def test_merge_record_sets_allows_missing_tables(spark):
    patients_df = make_df(spark, "patients", [{}])
    conditions_df = make_df(spark, "conditions", [{}])
    merged = record_sets.merge_record_sets(
        [
            {"patients": patients_df},
            {},
            {"patients": patients_df, "conditions": conditions_df},
        ]
    )
    assert {name: df.count() for name, df in merged.items()} == {
        "patients": 2,
        "conditions": 1,
    }


def test_truncate_with_empty_input_preserves_existing_rows(spark, warehouse):
    warehouse.append({"conditions": make_df(spark, "conditions", [{}])})
    empty_tables = {"conditions": make_df(spark, "conditions", [])}
    load_results = load.load_tables(warehouse, empty_tables, WriteMode.TRUNCATE)
    assert load_results == {"conditions": TableLoadResult("skipped")}
    assert warehouse["conditions"].count() == 1


def test_write_if_empty_raises_for_nonempty_table_but_loads_others(spark, warehouse):
    tables = {
        table: make_df(spark, table, [{}]) for table in ("patients", "conditions")
    }
    warehouse.append({"patients": tables["patients"]})
    with pytest.raises(TableNotEmptyError, match="patients") as exc_info:
        load.load_tables(warehouse, tables, WriteMode.IF_EMPTY)
    assert exc_info.value.loads == {
        "patients": TableLoadResult("refused"),
        "conditions": TableLoadResult("written", 1),
    }


def test_upsert_is_atomic_idempotent_and_rewrites_only_affected_runs(spark, warehouse):
    existing_rows = [
        {"observation_id": key, "run_id": run_id}
        for key, run_id in ("a1", "a1", "b1", "c2")
    ]
    warehouse.append({"observations": make_df(spark, "observations", existing_rows)})
    rows_before = collect_rows(warehouse["observations"])
    unaffected_run_df = spark.sql("SELECT '2' AS run_id")
    unaffected_files = (
        warehouse.table("observations").matching(unaffected_run_df).inputFiles()
    )
    updates_df = make_df(
        spark, "observations", [{"observation_id": "a"}, {"observation_id": "d"}]
    )
    updates_df = updates_df.withColumns({"record_id": lit(1), "run_id": lit("merge")})

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("chartlake.sources.storage.Folder.create_text", lambda *_: 1 / 0)
        load.upsert(warehouse, "observations", updates_df)
    assert_same_rows(collect_rows(warehouse["observations"]), rows_before)

    for _ in range(2):
        load.upsert(warehouse, "observations", updates_df)
        actual = sorted(
            warehouse["observations"].select("observation_id", "run_id").collect()
        )
        assert actual == [("a", "merge"), ("b", "1"), ("c", "2"), ("d", "merge")]
    assert unaffected_files and set(unaffected_files) <= set(
        warehouse["observations"].inputFiles()
    )


def test_compaction_is_idempotent(spark, warehouse):
    duplicate_rows = [
        {"patient_id": "a", "city": city} for city in ("X", "Y", "Y", None)
    ]
    warehouse.append({"patients": make_df(spark, "patients", duplicate_rows)})
    assert column(maintenance.compact(warehouse), "rows_dropped") == [3]
    assert column(maintenance.compact(warehouse), "rows_dropped") == [0]
    assert column(warehouse["patients"], "city") == ["Y"]

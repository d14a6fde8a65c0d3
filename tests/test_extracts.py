"""Tests for bundle export round trips and the pseudonymized research extract."""

import hashlib
import math
from datetime import date, timedelta
from itertools import batched, groupby

import pytest

from chartlake import schemas
from chartlake.operators.extracts import pseudonymize_table
from chartlake.plans.reports import publish_extract
from tests import by_hand
from tests.support import assert_same_rows, make_df, collect_rows


def current_records(snapshot):
    for table in schemas.CLINICAL_TABLES:
        for row in snapshot.sql(f"FROM current_{table}"):
            yield table, {
                field.name: row[field.name] for field in schemas.record_fields(table)
            }


def to_ingested_record(table, record):
    if table == "patients":
        return record | ({"deceased": True} if record["deceased_date"] else {})
    record = record | {"patient_id": record["patient_id"].rpartition("/")[2]}
    if not math.isfinite(record.get("value_quantity") or 0):
        record["value_quantity"] = None
    if (record.get("value_quantity"), record.get("value_unit")) != (None, None):
        record["value_string"] = None
    return record


def test_paginated_bundles_round_trip_records_in_order(snapshot):
    def sort_key(entry):
        table, record = entry
        table_index = list(schemas.CLINICAL_TABLES).index(table)
        return record["patient_id"], table_index, record[schemas.id_column(table)]

    expected = []
    sorted_records = sorted(current_records(snapshot), key=sort_key)
    for patient_id, entries in groupby(
        sorted_records, lambda entry: entry[1]["patient_id"]
    ):
        for page_number, page in enumerate(batched(entries, 1000), 1):
            boundary_ids = sort_key(page[0])[2], sort_key(page[-1])[2]
            expected.append(
                (
                    patient_id,
                    page_number,
                    len(page),
                    *boundary_ids,
                    [to_ingested_record(*e) for e in page],
                )
            )

    actual = [
        (
            *list(row.values())[:5],
            [by_hand.typed_record(*r) for r in by_hand.records(row)],
        )
        for row in snapshot.query("export_patient_bundles")
    ]
    assert sorted(actual) == expected


def test_extract_hashes_ids_and_shifts_dates(snapshot):
    def hash_with_secret(text):
        return hashlib.sha256(f"study-1:{text}".encode()).hexdigest()

    expected = []
    for table, record in current_records(snapshot):
        shift = timedelta(
            1 + int(hash_with_secret(f"shift:{record['patient_id']}")[:8], 16) % 365
        )
        effective_at = record.get("effective_date")
        start = (
            record.get("birth_date")
            or record.get("onset_date")
            or (effective_at and effective_at.date())
        )
        end = record.get("deceased_date") or record.get("abatement_date")
        expected.append(
            {
                "table_name": table,
                "record_key": hash_with_secret(
                    f"{table}:{record[schemas.id_column(table)]}"
                ),
                "patient_key": hash_with_secret(f"patients:{record['patient_id']}"),
                "start_date": start and start - shift,
                "end_date": end and end - shift,
                "code": record.get("code"),
                "value_quantity": record.get("value_quantity"),
            }
        )
    assert_same_rows(snapshot.query("pseudonymized_extract"), expected)


def test_extract_omits_identifiers_and_requires_secret(spark, warehouse):
    # The patient and the secret are synthetic test data.
    patient = {
        "patient_id": "known-id",
        "city": "Ashby",
        "birth_date": date(1950, 1, 1),
    }
    patients_df = make_df(spark, "patients", [patient])
    [stored_row] = collect_rows(
        publish_extract({"patients": patients_df}, warehouse, "hush")["patients"]
    )
    assert not {*patient.values(), "hush", "run"} & set(stored_row.values())
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_table("patients", patients_df, "")

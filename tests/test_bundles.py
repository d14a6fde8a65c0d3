"""Tests for parsing and flattening FHIR bundle files."""

import json
from collections import Counter

import pytest

from chartlake import schemas
from chartlake.operators import bundles, flatten
from tests import by_hand
from tests.awkward import CONDITION, OBSERVATION, PATIENT, make_bundle
from tests.by_hand import convert_or_none, get_path_or_none, text
from tests.support import assert_same_rows, column, make_df, collect_rows, utc


def make_bundle_files(spark, *contents):
    rows = (
        {"object_name": f"{n:03d}.json", "content": c} for n, c in enumerate(contents)
    )
    return make_df(spark, "bundle_files", rows)


def iter_bundle_entries(snapshot, *resource_types):
    for file in by_hand.filter_json_files(snapshot["bundle_files"]):
        entries = by_hand.parse_entries(file) or []
        for index, resource_type, entry in entries:
            if resource_type in resource_types:
                key = {"object_name": file["object_name"], "entry_index": index}
                yield key, resource_type, entry["resource"], entries


def expected_resource_record(resource):
    record = by_hand.flatten_resource(resource)
    return record | {
        "resource_type": resource.get("resourceType"),
        "deceased": convert_or_none(record["deceased"], schemas.BOOLEAN),
        "value_quantity": convert_or_none(record["value_quantity"], schemas.DOUBLE),
        "effective_text": record["effective_date"],
        "effective_date": convert_or_none(record["effective_date"], schemas.TIMESTAMP),
    }


def select_fields(record, names):
    return {name: record.get(name) for name in names.split()}


VALUE_COLUMNS = "value_quantity value_unit value_string"
FLATTEN_QUERIES = {
    "flatten_patients": (
        "Patient",
        "patient_id birth_date gender race ethnicity city state postal_code deceased deceased_date",
    ),
    "flatten_conditions": (
        "Condition",
        "condition_id patient_id code code_display clinical_status onset_date abatement_date",
    ),
    "flatten_observations": (
        "Observation",
        f"observation_id patient_id code code_display category {VALUE_COLUMNS}"
        " effective_text effective_date",
    ),
    "patient_race_ethnicity": ("Patient", "patient_id race ethnicity"),
    "patient_address": ("Patient", "patient_id city state postal_code"),
    "patient_mortality": ("Patient", "patient_id deceased deceased_date"),
    "observation_values": ("Observation", f"observation_id {VALUE_COLUMNS}"),
    "subject_keys": ("Condition Observation", "resource_type patient_id"),
    "primary_codings": (
        "Condition Observation",
        "resource_type code code_display clinical_status category",
    ),
    "clinical_dates": (
        "Patient Condition",
        "resource_type birth_date deceased_date onset_date abatement_date",
    ),
}


@pytest.mark.parametrize("name", FLATTEN_QUERIES)
def test_flatten_query_matches_reference(snapshot, name):
    resource_types, columns = FLATTEN_QUERIES[name]
    entries = iter_bundle_entries(snapshot, *resource_types.split())
    expected = [
        key | select_fields(expected_resource_record(resource), columns)
        for key, _, resource, _ in entries
    ]
    assert_same_rows(snapshot.query(name), expected)


def test_quarantine_lists_exactly_the_failed_files(snapshot):
    failed = [
        f
        for f in by_hand.filter_json_files(snapshot["bundle_files"])
        if by_hand.parse_entries(f) is None
    ]
    result = snapshot.query("bundle_quarantine")
    assert all(row.pop("reason") for row in result)
    assert_same_rows(
        result, [select_fields(file, "object_name source_prefix") for file in failed]
    )


def test_routed_resources_match_source_json(snapshot):
    routed = snapshot.query("route_resources")
    by_key = {(row["object_name"], row["entry_index"]): row for row in routed}
    expected = list(iter_bundle_entries(snapshot, *by_hand.TABLE_BY_RESOURCE_TYPE))
    assert len(routed) == len(expected)
    for key, resource_type, resource, _ in expected:
        row = by_key[tuple(key.values())]
        assert (row["resource_type"], row["resource_id"]) == (
            resource_type,
            text(resource, "id"),
        )
        assert json.loads(row["resource"]) == resource


def test_flattens_observation_components(snapshot):
    expected = []
    for key, _, resource, _ in iter_bundle_entries(snapshot, "Observation"):
        panel = expected_resource_record(resource)
        components = get_path_or_none(resource, "component")
        for index, component in enumerate(
            components if isinstance(components, list) else []
        ):
            if isinstance(component, dict):
                expected.append(
                    key
                    | {"component_index": index}
                    | select_fields(panel, "observation_id patient_id")
                    | {"panel_code": panel["code"]}
                    | select_fields(
                        expected_resource_record(component),
                        f"code code_display {VALUE_COLUMNS}",
                    )
                    | select_fields(panel, "effective_date")
                )
    assert_same_rows(snapshot.query("flatten_components"), expected)


def test_resolves_subject_references(snapshot):
    expected = []
    for key, resource_type, resource, entries in iter_bundle_entries(
        snapshot, "Condition", "Observation"
    ):
        patients = [
            entry for _, entry_type, entry in entries if entry_type == "Patient"
        ]
        subject = text(resource, "subject.reference")
        url_matches = [
            entry for entry in patients if get_path_or_none(entry, "fullUrl") == subject
        ]
        if subject is None:
            rule, patient_id = "missing", None
        elif url_matches:
            rule = "full_url"
            patient_id = text(url_matches, "0.resource.id")
        elif subject.startswith("urn:uuid:"):
            rule = "urn"
            patient_id = subject.removeprefix("urn:uuid:")
        else:
            rule = "path"
            patient_id = subject.partition("/_history/")[0].rpartition("/")[2]
        patient_ids = {text(entry, "resource.id") for entry in patients} - {None}
        expected.append(
            key
            | {
                "resource_type": resource_type,
                "reference": subject,
                "resolved_by": rule,
            }
            | {"patient_id": patient_id, "in_file": patient_id in patient_ids}
        )
    assert_same_rows(snapshot.query("resolve_subjects"), expected)


def test_profiles_resource_fields(snapshot):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    resource_counts = Counter()
    file_counts = Counter()
    for file in by_hand.filter_json_files(snapshot["bundle_files"]):
        entries = get_path_or_none(by_hand.parse_object(file["content"]), "entry")
        resources = (
            [get_path_or_none(entry, "resource") for entry in entries]
            if isinstance(entries, list)
            else []
        )
        field_keys = [
            (
                resource_type if isinstance(resource_type, str) else None,
                field,
                json_types.get(type(value), "number"),
            )
            for resource in resources
            if isinstance(resource, dict)
            for resource_type in [resource.get("resourceType")]
            for field, value in resource.items()
        ]
        resource_counts.update(field_keys)
        file_counts.update(set(field_keys))
    columns = ("resource_type", "field", "json_type", "resource_count", "file_count")
    expected = [
        dict(zip(columns, (*key, n, file_counts[key])))
        for key, n in resource_counts.items()
    ]
    assert_same_rows(snapshot.query("resource_field_census"), expected)


@pytest.mark.parametrize("max_files", [100, 0])
def test_bundle_sample_counts_resources_per_file(snapshot, max_files):
    listing = sorted(
        by_hand.filter_json_files(snapshot["bundle_files"]),
        key=lambda f: f["object_name"],
    )
    expected = []
    for rank, file in enumerate(listing[: max_files or None], start=1):
        entries = by_hand.parse_entries(file)
        counts = Counter(resource_type for _, resource_type, _ in entries or [])
        expected.append(
            {
                "object_name": file["object_name"],
                "file_rank": rank,
                "failed": entries is None,
            }
            | {
                f"{resource_type.lower()}_count": counts[resource_type]
                for resource_type in by_hand.TABLE_BY_RESOURCE_TYPE
            }
        )
    assert_same_rows(snapshot.query("bundle_sample", max_files=max_files), expected)


def test_rejects_negative_max_files(spark):
    with pytest.raises(ValueError, match="negative"):
        bundles.dry_run_parse(make_bundle_files(spark, "{}"), -1)


def test_invalid_entry_fails_file_and_reports_entry_index(spark):
    files_df = make_bundle_files(
        spark, make_bundle(PATIENT, CONDITION | {"code": None})
    )
    assert column(bundles.failed_files(files_df), "reason") == [
        "Condition.code is not a concept in entry 1"
    ]
    assert flatten.flatten_patients(files_df).isEmpty()


def test_only_falsy_values_are_treated_as_empty_arrays(spark):
    falsy = [None, False, 0, 0.0, -0.0, "", [], {}]
    truthy = ["[]", "{}", "0", "false", True, 1, [0]]
    values = falsy + truthy
    contents = [make_bundle(PATIENT | {"address": value}) for value in values]
    contents += [make_bundle(OBSERVATION | {"category": value}) for value in values]
    contents += [
        make_bundle(CONDITION | {"code": {"coding": value}}) for value in values
    ]
    reasons = column(
        bundles.parse_bundles(make_bundle_files(spark, *contents)).drop("entries"),
        "reason",
    )
    assert list(map(bool, reasons)) == ([False] * len(falsy) + [True] * len(truthy)) * 3


def test_describe_documents_reports_validity_type_and_entry_count(spark):
    expected = {
        ' {"resourceType": "A", "resourceType": "B", "entry": [1, {}]}\n': (
            True,
            "B",
            2,
        ),
        '{"resourceType": 1, "entry": {}}': (True, None, None),
        '{"entry": []} and more': (False, None, None),
        "[{}]": (False, None, None),
        "": (False, None, None),
    }
    result_df = bundles.describe_documents(
        make_bundle_files(spark, *expected).select("content")
    )
    assert result_df.collect() == list(expected.values())


def test_oversized_attachment_does_not_drop_bundle_records(spark):
    # "@" is a placeholder for 25 million characters. All but the first file are deliberately invalid.
    valid_bundle = make_bundle(
        {"resourceType": "Binary", "id": 'a"\\', "data": '@\n"é'}, PATIENT
    )
    expected = {
        valid_bundle: (True, None),
        make_bundle(OBSERVATION | {"note": "@"}): (
            True,
            "Observation holds a string that is too long to parse in entry 0",
        ),
        f"{valid_bundle}]": (False, "content is not exactly one JSON object"),
        valid_bundle.replace("@", "@\\x"): (
            False,
            "content is not exactly one JSON object",
        ),
    }
    expanded_content_expr = (
        "replace(content, '@', repeat(left(object_name, 1), 25000000)) AS content"
    )
    files_df = (
        make_bundle_files(spark, *expected)
        .repartition(4)
        .selectExpr("object_name", expanded_content_expr)
    )
    patient_count_expr = f"size({bundles.entries_for_tables('patients')})"
    parsed = bundles.parse_bundles(files_df).selectExpr(
        "object_name", "reason", patient_count_expr
    )
    metadata, parsed = (
        sorted(df.collect()) for df in (bundles.describe_documents(files_df), parsed)
    )
    assert [(m[1], p[1]) for m, p in zip(metadata, parsed)] == list(expected.values())
    assert (metadata[0].entry_count, parsed[0][2]) == (2, 1)


def test_choice_types_are_resolved_by_key_presence(spark):
    deceased_patient = PATIENT | {"deceasedDateTime": None, "deceasedBoolean": False}
    files_df = make_bundle_files(
        spark, make_bundle(deceased_patient, OBSERVATION | {"valueQuantity": {}})
    )
    [patient] = collect_rows(flatten.flatten_patients(files_df))
    [observation] = collect_rows(flatten.flatten_observations(files_df))
    assert (patient["deceased"], patient["deceased_date"]) == (True, None)
    assert select_fields(observation, VALUE_COLUMNS) == dict.fromkeys(
        VALUE_COLUMNS.split()
    )


def test_patient_id_is_last_path_segment_of_reference(spark):
    id_by_reference = {
        "Patient/a": "a",
        "urn:uuid:a": "urn:uuid:a",
        "Patient/a/_history/2": "2",
        "P/": "",
    }
    conditions = (
        CONDITION | {"subject": {"reference": subject}} for subject in id_by_reference
    )
    conditions_df = flatten.flatten_conditions(
        make_bundle_files(spark, make_bundle(*conditions))
    )
    assert column(conditions_df, "patient_id") == list(id_by_reference.values())


def test_dates_stay_local_and_timestamps_convert_to_utc(spark):
    local_evening = "2020-01-01T23:30:00-06:00"
    resources = (
        CONDITION | {"onsetDateTime": local_evening},
        OBSERVATION | {"effectiveDateTime": local_evening},
    )
    files_df = make_bundle_files(spark, make_bundle(*resources))
    assert column(flatten.flatten_conditions(files_df), "onset_date") == ["2020-01-01"]
    assert column(flatten.flatten_observations(files_df), "effective_date") == [
        utc(2020, 1, 2, 5, 30)
    ]

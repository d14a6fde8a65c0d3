"""Pure Python reference implementation of parsing and casting, to verify the Spark expressions."""

import json
import re
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from chartlake import schemas

ABSENT = object()
INVALID = object()
TABLE_BY_RESOURCE_TYPE = {
    "Patient": "patients",
    "Condition": "conditions",
    "Observation": "observations",
}


def parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_path(value, path):
    """Return the value at a dotted path such as `code.coding.0`, or ABSENT if it is missing."""
    for key in path.split("."):
        if key == "0":
            value = value[0] if isinstance(value, list) and value else ABSENT
        else:
            value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def get_path_or_none(value, path):
    result = get_path(value, path)
    return None if result is ABSENT else result


def text(value, path):
    result = get_path_or_none(value, path)
    if result is None or isinstance(result, str):
        return result
    return json.dumps(result, separators=(",", ":"), sort_keys=True)


def convert(value, data_type):
    """Cast a JSON value to `data_type`, returning INVALID if the cast fails."""
    if value is None:
        return None
    if isinstance(value, (dict, list)):
        return INVALID
    if data_type == schemas.BOOLEAN:
        return value if isinstance(value, bool) else INVALID
    value_str = value if isinstance(value, str) else json.dumps(value)
    if data_type == schemas.DOUBLE:
        number = get_path_or_none(parse_object(f'{{"n":{value_str}}}'), "n")
        is_valid_number = (
            type(number) in (int, float) and value_str == value_str.strip()
        )
        return float(number) if is_valid_number else INVALID
    format_mask = re.sub("[0-9]", "9", value_str)
    try:
        if data_type == schemas.DATE and format_mask == "9999-99-99":
            return date.fromisoformat(value_str)
        time_pattern = r"([T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?)?"
        if data_type == schemas.TIMESTAMP and re.fullmatch(
            "9999-99-99" + time_pattern, format_mask
        ):
            timestamp = datetime.fromisoformat(value_str)
            return timestamp.replace(
                tzinfo=timestamp.tzinfo or timezone.utc
            ).astimezone(timezone.utc)
    except ValueError:
        return INVALID
    return value_str if data_type == schemas.STRING else INVALID


def convert_or_none(value, data_type):
    converted = convert(value, data_type)
    return None if converted is INVALID else converted


def typed_record(table, record):
    return {
        f.name: convert(record.get(f.name), f.dataType)
        for f in schemas.record_fields(table)
    }


def validate_record(table, record):
    typed = typed_record(table, record)
    missing = {
        name: "missing"
        for name in schemas.required_columns(table)
        if typed[name] is None
    }
    return missing | {
        name: "invalid" for name, value in typed.items() if value is INVALID
    }


def validate_staged_row(row):
    record = parse_object(row["payload"])
    if record is None or row["table_name"] not in schemas.CLINICAL_TABLES:
        return {"*": "malformed"}
    return validate_record(row["table_name"], record)


def valid_batch_records(staged_rows):
    """Return (staged row, typed record) pairs from fully valid batches, ordered by record_id."""
    rejected_batch_ids = {
        row["batch_id"] for row in staged_rows if validate_staged_row(row)
    }
    return [
        (row, typed_record(row["table_name"], parse_object(row["payload"])))
        for row in sorted(staged_rows, key=lambda row: row["record_id"])
        if row["batch_id"] not in rejected_batch_ids
    ]


def _select_value_field(observation):
    keys = ("valueQuantity", "valueString", "valueCodeableConcept")
    return next(({key: observation[key]} for key in keys if key in observation), {})


def _extension_kind(extension):
    url = text(extension, "url") or ""
    return next(
        (kind for kind in ("race", "ethnicity") if f"us-core-{kind}" in url), None
    )


_SHAPE_VALIDATORS = {
    "object": lambda v: isinstance(v, dict),
    "objects": lambda v: isinstance(v, list)
    and all(isinstance(item, dict) for item in v),
    "list": lambda v: not v or isinstance(get_path(v, "0"), dict),
    "string": lambda v: isinstance(v, str),
    "text": lambda v: v is None or isinstance(v, str),
}
_FACT_SHAPES = "code:object code.coding:list subject:object subject.reference:text"
_RESOURCE_SHAPES = {
    "Patient": "extension:objects address:list birthDate:text deceasedDateTime:text",
    "Condition": f"{_FACT_SHAPES} clinicalStatus:object clinicalStatus.coding:list"
    " onsetDateTime:text abatementDateTime:text",
    "Observation": f"{_FACT_SHAPES} category:list category.0.coding:list",
}
_VALUE_SHAPES = (
    "valueQuantity:object valueCodeableConcept:object valueCodeableConcept.coding:list"
)


def _matches_shapes(value, shape_specs):
    pairs = (spec.split(":") for spec in shape_specs.split())
    return all(
        get_path(value, path) is ABSENT
        or _SHAPE_VALIDATORS[shape](get_path(value, path))
        for path, shape in pairs
    )


def _is_valid_entry(entry):
    resource = get_path_or_none(entry, "resource")
    resource_type = text(entry, "resource.resourceType")
    if not (
        _matches_shapes(entry, "resource:object")
        and _matches_shapes(resource, _RESOURCE_SHAPES.get(resource_type, ""))
    ):
        return False
    if resource_type == "Patient":
        return all(
            _matches_shapes(
                e,
                "url:string extension:objects" if _extension_kind(e) else "url:string",
            )
            for e in get_path_or_none(resource, "extension") or []
        )
    return resource_type != "Observation" or _matches_shapes(
        _select_value_field(resource), _VALUE_SHAPES
    )


def parse_entries(file):
    """Return (index, resource type, entry) per clinical entry, or None if the file is malformed."""
    document = parse_object(file["content"])
    if document is None or not _matches_shapes(document, "entry:objects"):
        return None
    entries = get_path_or_none(document, "entry") or []
    if not all(map(_is_valid_entry, entries)):
        return None
    typed_entries = (
        (i, text(entry, "resource.resourceType"), entry)
        for i, entry in enumerate(entries)
    )
    return [item for item in typed_entries if item[1] in TABLE_BY_RESOURCE_TYPE]


def filter_json_files(files):
    return [file for file in files if file["object_name"].endswith(".json")]


def flatten_resource(resource):
    """Flatten a resource into uncast column values for any of the clinical tables."""
    value = _select_value_field(resource)
    subject = text(resource, "subject.reference")
    patient_id = (
        text(resource, "id") if resource.get("resourceType") == "Patient" else None
    )
    text_paths = {
        "condition_id": "id",
        "observation_id": "id",
        "gender": "gender",
        "city": "address.0.city",
        "state": "address.0.state",
        "postal_code": "address.0.postalCode",
        "code": "code.coding.0.code",
        "code_display": "code.coding.0.display",
        "clinical_status": "clinicalStatus.coding.0.code",
        "category": "category.0.coding.0.code",
    }
    date_paths = {
        "birth_date": "birthDate",
        "deceased_date": "deceasedDateTime",
        "onset_date": "onsetDateTime",
        "abatement_date": "abatementDateTime",
    }
    record = {name: text(resource, path) for name, path in text_paths.items()}
    record |= {
        name: (text(resource, path) or "")[:10] or None
        for name, path in date_paths.items()
    }
    if resource.get("resourceType") == "Patient":
        last_extension_by_kind = {
            _extension_kind(e): e for e in get_path_or_none(resource, "extension") or []
        }
        for kind in ("race", "ethnicity"):
            children = (
                get_path_or_none(last_extension_by_kind, f"{kind}.extension") or []
            )
            record[kind] = text(
                [c for c in children if c.get("url") == "text"], "0.valueString"
            )
    else:
        patient_id = subject and subject.rpartition("/")[2]
    return record | {
        "patient_id": patient_id,
        "deceased": "deceasedDateTime" in resource
        or get_path_or_none(resource, "deceasedBoolean"),
        "value_quantity": get_path_or_none(value, "valueQuantity.value"),
        "value_unit": text(value, "valueQuantity.unit"),
        "value_string": text(
            value,
            (
                "valueString"
                if "valueString" in value
                else "valueCodeableConcept.coding.0.display"
            ),
        ),
        "effective_date": text(resource, "effectiveDateTime"),
    }


def records(file):
    """Return a file's (table, flattened record) pairs, or an empty list if it is malformed."""
    return [
        (TABLE_BY_RESOURCE_TYPE[resource_type], flatten_resource(entry["resource"]))
        for _, resource_type, entry in parse_entries(file) or []
    ]


def summarize_deliveries(files):
    """Return the processed and failed file counts and the parsed records per source prefix."""
    deliveries = {file["source_prefix"]: Delivery() for file in files}
    for file in filter_json_files(files):
        delivery = deliveries[file["source_prefix"]]
        failed = parse_entries(file) is None
        delivery.processed += not failed
        delivery.failed += failed
        delivery.records += records(file)
    return deliveries


@dataclass
class Delivery:
    processed: int = 0
    failed: int = 0
    records: list = field(default_factory=list)

    @property
    def is_valid(self):
        return not any(validate_record(*record) for record in self.records)

    @property
    def times(self):
        effective_dates = (
            r["effective_date"] for table, r in self.records if table == "observations"
        )
        return [time for time in effective_dates if time]

    def count(self, table):
        return sum(name == table for name, _ in self.records)

"""A small synthetic snapshot that covers edge cases.

Columns have low cardinality so that ties, duplicates and boundary values are common. The data is
skewed: one patient accounts for a third of the rows.
"""

import copy
import json
import random
from datetime import date, timedelta

from tests.support import utc

NAN, INFINITY = float("nan"), float("inf")
RUN_IDS = ["007", "7", "a/b=c%20", "run x", "Run x", "", "20250101_000000_00000001"]
LOAD_TIMESTAMPS = [
    utc(2024, 3, 1),
    utc(2024, 6, 1),
    utc(2024, 6, 1, 0, 0, 0, 1),
    utc(2025, 1, 10),
]
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
DISPLAY_NAMES = ["Flu", "flu", "Flu ", "é", "é", "～", "\U0001f600", "", None]
EDGE_CASE_DATES = [
    date(1900, 1, 1),
    date(1969, 12, 31),
    date(2020, 2, 29),
    date(2023, 1, 15),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 1, 15),
    date(2024, 1, 16),
    date(2024, 3, 1),
    date(2025, 1, 14),
    date(2025, 1, 15),
    date(2031, 5, 5),
    None,
]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1960, 12, 31),
    date(1961, 1, 1),
    date(2024, 1, 2),
    None,
]
PATIENT_IDS = [f"p{number}" for number in range(90)]


def _codeable_concept(code, display):
    return {
        "coding": [{"code": code, "display": display}, {"code": "second"}],
        "text": "unused",
    }


def _demographic_extension(kind, text):
    children = [{"url": "ombCategory"}, {"url": "text", "valueString": text}]
    return {"url": f"http://example.org/us-core-{kind}", "extension": children}


PATIENT = {
    "resourceType": "Patient",
    "id": "a",
    "gender": "female",
    "birthDate": "1950-02-03",
    "deceasedBoolean": False,
    "address": [
        {"city": "Ashby", "state": "North", "postalCode": "00123"},
        {"city": "Other"},
    ],
    "extension": [
        _demographic_extension("race", "Race A"),
        _demographic_extension("ethnicity", "Ethnicity B"),
    ],
}
CONDITION = {
    "resourceType": "Condition",
    "id": "c",
    "subject": {"reference": "Patient/a"},
    "code": _codeable_concept("44", "Cough"),
    "clinicalStatus": {"coding": [{"code": "active"}]},
    "onsetDateTime": "2020-01-01T23:30:00-06:00",
    "abatementDateTime": "2020-02-01",
}
OBSERVATION = {
    "resourceType": "Observation",
    "id": "o",
    "subject": {"reference": "urn:uuid:temporary"},
    "code": _codeable_concept("8867-4", "Heart rate"),
    "category": [{"coding": [{"code": "vital-signs"}]}],
    "effectiveDateTime": "2024-06-01T23:30:00.25-06:00",
    "valueQuantity": {"value": 71.5, "unit": "/min"},
    "valueString": "hidden",
    "component": [
        {"code": {"coding": [{"code": "8480-6"}]}, "valueQuantity": {"value": 120}}
    ],
}
_VARIANTS = [
    {"resourceType": "Patient", "id": "b", "deceasedDateTime": "2021-03-04T05:06:07Z"},
    {
        "resourceType": "Observation",
        "id": "coded",
        "subject": {"reference": "Patient/a/_history/2"},
        "valueCodeableConcept": {"coding": [{"display": "Never"}]},
    },
    {
        "resourceType": "Observation",
        "id": "noted",
        "subject": {"reference": "urn:uuid:a"},
        "valueString": "note",
        "valueCodeableConcept": None,
    },
]
_REMOVE = object()
_REPLACEMENTS = [
    _REMOVE,
    None,
    "",
    "x",
    "7",
    7,
    True,
    [],
    {},
    [None],
    [{}],
    ["x"],
    {"k": 1},
]


def make_bundle(*resources):
    return json.dumps({"entry": [{"resource": resource} for resource in resources]})


def _iter_json_paths(value, path=()):
    keys = (
        value
        if isinstance(value, dict)
        else range(len(value) * isinstance(value, list))
    )
    for key in keys:
        yield (*path, key)
        if isinstance(value[key], (dict, list)):
            yield from _iter_json_paths(value[key], (*path, key))


def mutations(original):
    """Yield each variant of a JSON value with one field or element removed or replaced."""
    for *parent_keys, last_key in _iter_json_paths(original):
        for replacement in _REPLACEMENTS:
            mutated = parent = copy.deepcopy(original)
            for key in parent_keys:
                parent = parent[key]
            if replacement is _REMOVE:
                del parent[last_key]
            else:
                parent[last_key] = replacement
            yield mutated


def _bundle_contents():
    patient_entry = {
        "fullUrl": "urn:uuid:temporary",
        "resource": {"resourceType": "Patient", "id": "a"},
    }
    for resource in (PATIENT, CONDITION, OBSERVATION, *_VARIANTS):
        for mutated in mutations(resource):
            yield json.dumps({"entry": [{"resource": mutated}, patient_entry]})
    for mutated in mutations({"resourceType": "Bundle", "entry": [patient_entry]}):
        if isinstance(mutated.get("entry"), list):
            mutated["entry"] = [
                *mutated["entry"],
                {"resource": OBSERVATION},
                patient_entry,
            ]
        yield json.dumps(mutated)

    # Deliberately corrupted or unusual documents.
    valid_json = make_bundle(PATIENT, CONDITION, OBSERVATION, OBSERVATION)
    yield from [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:40],
    ]
    yield from (
        valid_json + suffix
        for suffix in (" \r\n", " ok", "]", "}", ",", ",0", ",0]", valid_json, "\0")
    )
    yield from [
        "﻿{}",
        "{'entry': []}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1,}',
    ]
    yield from [
        '{"entry": null, "entry": []}',
        '{"entry": [], "entry": null}',
        "/**/{}",
    ]
    yield json.dumps(json.loads(valid_json), indent=2)
    yield valid_json.replace(
        '"id": "a"', '"id": "first", "id": "\\u00e9\\ud83d\\ude00"'
    )
    yield make_bundle(
        PATIENT, {"resourceType": "AllergyIntolerance", "category": ["food"], "code": 1}
    )
    ambiguous_extension = {
        "url": "us-core-race us-core-ethnicity",
        "extension": [{"url": "text"}],
    }
    multi_text_extension = _demographic_extension("race", "A")
    multi_text_extension["extension"].append({"url": "text", "valueString": "B"})
    for extension in (
        ambiguous_extension,
        multi_text_extension,
        {"url": "us-core-race"},
        {"url": "other", "extension": None},
    ):
        yield make_bundle(PATIENT | {"extension": [*PATIENT["extension"], extension]})


def _bundle_files(rng):
    suffixes = [".json"] * 40 + [".JSON", ".json.tmp"]
    for index, content in enumerate(_bundle_contents()):
        prefix = f"drop {index // 40}/"
        yield {
            "object_name": f"{prefix}{rng.choice(['', 'a b/', '_'])}{index}{rng.choice(suffixes)}",
            "source_prefix": prefix,
            "uploaded_at": utc(2025, 1, 2) + timedelta(minutes=30 * rng.randrange(4)),
            "content": content,
        }
    for prefix, name in (("unlisted/", "a.txt"), ("all bad/", "a.json")):
        yield {
            "object_name": prefix + name,
            "source_prefix": prefix,
            "uploaded_at": utc(2025, 1, 2),
            "content": "{",
        }


def _payloads():
    lab = {
        "observation_id": "o1",
        "patient_id": "p1",
        "code": "L1",
        "code_display": "Lab",
    }
    lab |= {"category": "laboratory", "value_quantity": 500, "value_unit": "u"}
    records = {
        "patients": {
            "patient_id": "p1",
            "birth_date": "2000-01-01",
            "city": "A",
            "deceased": True,
        },
        "conditions": {
            "condition_id": "c1",
            "patient_id": "p1",
            "run_id": "old",
            "deceased": 1,
        },
        "observations": lab | {"effective_date": "2024-01-01", "loaded_at": "stale"},
    }
    for table, record in records.items():
        yield from ((table, json.dumps(mutated)) for mutated in mutations(record))
    # Deliberately malformed values, alongside similar valid ones.
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-05",
        "0000-01-01",
        "0001-01-01",
    ]
    dates += ["9999-12-31", "2024-01-01\n", " 2024-01-01", "２024-01-01", "1582-10-10"]
    for birth_date in dates:
        yield "patients", json.dumps(records["patients"] | {"birth_date": birth_date})
    times = [
        " 10:20:30",
        "T10:20",
        "T24:00:00",
        "T23:59:60",
        "t10:20:30",
        "T10:20:30z",
        "Z",
        "T",
    ]
    times += [
        "T10:20:30.",
        "T10:20:30.5Z",
        "T10:20:30.123456-23:59",
        "T10:20:30.1234567",
    ]
    times += ["T10:20:30+0100", "T10:20:30+01", "T10:20:30-00:30", "T10:20:30+24:00"]
    for index, time in enumerate(times):
        overrides = {
            "observation_id": f"t{index}",
            "effective_date": f"2024-03-10{time}",
        }
        yield "observations", json.dumps(lab | overrides)
    quantities = [
        "-1.5e3",
        "1E+2",
        "+1",
        "01",
        "1.",
        ".5",
        " 1",
        "1d",
        "NaN",
        "Infinity",
        "0x1",
    ]
    for index, quantity in enumerate([*quantities, 1e-9, 1e22, 0.1 + 0.2, -(10**40)]):
        overrides = {"observation_id": f"q{index}", "value_quantity": quantity}
        yield "observations", json.dumps(lab | overrides)
    valid_json = json.dumps(records["patients"])
    yield from (
        ("patients", text)
        for text in ("", "null", f"[{valid_json}]", valid_json[:-1], valid_json + "x")
    )
    yield from (
        (table, valid_json) for table in ("Patients", "patients ", "visits", "")
    )


def _random_lineage(rng):
    return {"run_id": rng.choice(RUN_IDS), "loaded_at": rng.choice(LOAD_TIMESTAMPS)}


def _random_patient_id(rng):
    orphan_ids = ["", "2", "urn:uuid:p1", "urn:uuid:nobody"]
    return "p0" if rng.random() < 1 / 3 else rng.choice(PATIENT_IDS[:70] + orphan_ids)


def _random_patient(rng):
    return _random_lineage(rng) | {
        "patient_id": "p0" if rng.random() < 1 / 3 else rng.choice(PATIENT_IDS),
        "birth_date": rng.choices(BIRTH_DATES + [date(2026, 1, 1)], [3, 9, 3, 1, 1, 1])[
            0
        ],
        "gender": rng.choices(["male", "female", "Male", "", None], [6, 6, 1, 1, 1])[0],
        "race": rng.choices(["a", "A", None], [8, 1, 1])[0],
        "state": rng.choices(["s", None], [8, 1])[0],
        "postal_code": rng.choice([f"{n:05d}" for n in range(30)] + ["", None] * 15),
        "deceased": rng.choices([True, False, None], [1, 4, 2])[0],
        "deceased_date": rng.choice(EDGE_CASE_DATES) if rng.random() < 0.4 else None,
        "loaded_at": rng.choice(LOAD_TIMESTAMPS) + timedelta(days=rng.randrange(8)),
    }


def _random_condition(rng):
    code = rng.choice([f"C{n}" for n in range(9)] + ["C0", "C1", "c1", "", "～", None])
    return _random_lineage(rng) | {
        "condition_id": "c0" if rng.random() < 0.1 else f"c{rng.randrange(700)}",
        "patient_id": _random_patient_id(rng),
        "code": code,
        "code_display": code if rng.random() < 0.8 else rng.choice(DISPLAY_NAMES),
        "clinical_status": rng.choices(
            ["active", "Active", "resolved", None], [7, 1, 2, 1]
        )[0],
        "onset_date": rng.choice(EDGE_CASE_DATES),
        "abatement_date": rng.choice(EDGE_CASE_DATES),
    }


def _random_observation(rng):
    timestamp = rng.choice(
        [utc(1970, 1, 1), utc(2023, 1, 15), utc(2024, 1, 15), utc(2025, 1, 14)]
    )
    timestamp += timedelta(
        hours=6 * rng.choice([0, 0, 1, 2, 4, 9]), microseconds=rng.randint(-1, 1)
    )
    code = rng.choice(
        ["8310-5", "8867-4", "8480-6", "L1", "L1", "L2", "L3", "flat", None]
    )
    value = rng.choice([float(rng.randint(-3, 9)), round(rng.lognormvariate(1, 1), 3)])
    if rng.random() < 0.1:
        value = rng.choice([None, NAN, INFINITY, -INFINITY, 0.0, -0.0])
    default_category = "vital-signs" if code and "-" in code else "laboratory"
    unit = "mm[Hg]" if code == "8480-6" else None if code == "L3" else "u"
    return _random_lineage(rng) | {
        "observation_id": "o0" if rng.random() < 0.1 else f"o{rng.randrange(4000)}",
        "patient_id": _random_patient_id(rng),
        "code": code,
        "code_display": rng.choices(["Lab", None, "lab "], [6, 3, 1])[0],
        "category": rng.choices(
            [default_category, "vital-signs", "Laboratory", None], [16, 1, 1, 1]
        )[0],
        "value_quantity": 0.1 if code == "flat" else value,
        "value_unit": rng.choices([unit, "U", None], [8, 1, 1])[0],
        "value_string": rng.choice([None] * 8 + DISPLAY_NAMES + ['"quoted"\n\r\\ ']),
        "effective_date": timestamp if rng.random() < 0.95 else None,
    }


def _random_completion(rng):
    count_columns = (
        "files_processed",
        "patients_loaded",
        "conditions_loaded",
        "observations_loaded",
    )
    return {name: rng.choice([None, 0, 30, 900]) for name in count_columns} | {
        "completed_at": utc(2024, 5, 1, 0, 0, rng.randrange(3), 100_000),
        "status": rng.choice(["running", "success", "failed", "Failed"]),
        "error_message": rng.choice([None, "two\nlines"]),
    }


def _random_metrics(rng, run_id):
    count_columns = [
        "files_processed",
        "files_failed",
        "patients_count",
        "conditions_count",
    ]
    return {
        name: rng.choice([None, 0, -1, 7])
        for name in [*count_columns, "observations_count"]
    } | {
        "run_id": run_id,
        "created_at": utc(2024, 5, 1),
        "processing_duration_seconds": rng.choice([None, 0.0, -1.0, 2.5]),
    }


def _random_reference_range(rng, range_id):
    return {
        "range_id": range_id,
        "code": rng.choice(["L1", "L2"]),
        "value_unit": rng.choice(["u", "U"]),
        "gender": rng.choice(["male", "female", None]),
        "age_from": rng.choice([None, 0, 64, 65]),
        "age_to": rng.choice([None, 63, 64]),
        "low_value": rng.choice([None, 1.0]),
        "high_value": rng.choice([None, 5.0]),
    }


def tables(seed=1):
    rng = random.Random(seed)

    def generate_with_duplicates(make_row, size):
        rows = [make_row(rng) for _ in range(size)]
        reloaded = [row | _random_lineage(rng) for row in rng.sample(rows, size // 10)]
        return rows + rng.sample(rows, size // 10) + reloaded

    load_run_ids = RUN_IDS[:-1] + [f"idle{n}" for n in range(9)]
    start_times = [utc(2024, 5, 1, 0, 0, second, 900_000) for second in range(3)]
    edges = "C0>A C1>A C1>B C2>C1 A>R B>R R>S S>R C3>C3 X>Y C4>d1 d1>d2 d2>d3 d3>d4 d4>S".split()
    return {
        "patients": generate_with_duplicates(_random_patient, 260),
        "conditions": generate_with_duplicates(_random_condition, 900),
        "observations": generate_with_duplicates(_random_observation, 3000),
        "bundle_files": list(_bundle_files(rng)),
        "staged_records": [
            {
                "record_id": n,
                "batch_id": n - (n % 7 == 0),
                "table_name": table,
                "payload": payload,
            }
            for n, (table, payload) in enumerate(_payloads())
        ],
        "load_runs": [
            _random_completion(rng)
            | {"run_id": run_id, "started_at": rng.choice(start_times)}
            | (
                {"status": "failed"}
                if run_id in ("007", "a/b=c%20", "run x", "")
                else {}
            )
            for run_id in load_run_ids
        ],
        "run_completions": [
            _random_completion(rng)
            | {"completion_id": n, "run_id": rng.choice(RUN_IDS)}
            for n in range(-3, 9)
        ],
        "run_metrics": [_random_metrics(rng, run_id) for run_id in load_run_ids],
        "reference_ranges": [
            _random_reference_range(rng, range_id) for range_id in range(20, 0, -1)
        ],
        "unit_conversions": [
            {
                "code": "L1",
                "from_unit": "U",
                "to_unit": "u",
                "factor": 0.5,
                "addend": -1.0,
            },
            {
                "code": "L1",
                "from_unit": "u",
                "to_unit": "v",
                "factor": 2.0,
                "addend": 0.0,
            },
        ],
        "code_parents": [
            dict(zip(("code", "parent_code"), edge.split(">"))) for edge in edges
        ],
    }

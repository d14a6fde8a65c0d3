"""Mappings from FHIR resource fields to the columns of the clinical tables.

Every column is extracted as raw text. Casting and validation happen later, in `conversions`, so
that the same rules apply to bundles and flat records.
"""

from chartlake import schemas
from chartlake.functions.conversions import to_raw_text
from chartlake.functions.json_values import JsonValue

# URL substrings that identify the US Core demographic extensions.
RACE_URL = "us-core-race"
ETHNICITY_URL = "us-core-ethnicity"

RESOURCE_TYPES = {
    "patients": "Patient",
    "conditions": "Condition",
    "observations": "Observation",
}


def extract_subject_key(resource: JsonValue) -> str:
    """Extract the patient key: the last path segment of the subject reference."""
    return f"substring_index({resource['subject']['reference'].text}, '/', -1)"


def extract_date_part(value: JsonValue) -> str:
    """Extract the date part of a date or timestamp string, without time zone conversion."""
    return f"nullif(substring({value.text}, 1, 10), '')"


def primary_coding(concept: JsonValue) -> JsonValue:
    return concept["coding"][0]


def url_contains(extension: JsonValue, substring: str) -> str:
    return f"contains({extension['url'].text}, '{substring}')"


def _demographic_text(
    patient: JsonValue, substring: str, unless: str | None = None
) -> str:
    """Extract the first `text` child of the last matching extension.

    An extension matches if its URL contains `substring` but not `unless`.
    """
    extension = JsonValue("x")
    child = JsonValue("child")
    predicate = url_contains(extension, substring)
    if unless:
        predicate += f" AND NOT {url_contains(extension, unless)}"
    last_match = JsonValue(
        f"try_element_at(filter({patient['extension'].elements}, x -> {predicate}), -1)"
    )
    text_children = f"filter({last_match['extension'].elements}, child -> {child['url'].text} = 'text')"
    return JsonValue(f"get({text_children}, 0)")["valueString"].text


def _patient_fields(patient: JsonValue) -> dict[str, str]:
    address = patient["address"][0]
    deceased_at = patient["deceasedDateTime"]
    deceased_flag = to_raw_text(patient["deceasedBoolean"], schemas.BOOLEAN)
    return {
        "patient_id": patient["id"].text,
        "birth_date": extract_date_part(patient["birthDate"]),
        "gender": patient["gender"].text,
        "race": _demographic_text(patient, RACE_URL),
        "ethnicity": _demographic_text(patient, ETHNICITY_URL, unless=RACE_URL),
        "city": address["city"].text,
        "state": address["state"].text,
        "postal_code": address["postalCode"].text,
        "deceased": f"if({deceased_at.is_absent}, {deceased_flag}, 'true')",
        "deceased_date": extract_date_part(deceased_at),
    }


def _fact_fields(resource: JsonValue, id_column: str) -> dict[str, str]:
    coding = primary_coding(resource["code"])
    return {
        id_column: resource["id"].text,
        "patient_id": extract_subject_key(resource),
        "code": coding["code"].text,
        "code_display": coding["display"].text,
    }


def _condition_fields(condition: JsonValue) -> dict[str, str]:
    return _fact_fields(condition, "condition_id") | {
        "clinical_status": primary_coding(condition["clinicalStatus"])["code"].text,
        "onset_date": extract_date_part(condition["onsetDateTime"]),
        "abatement_date": extract_date_part(condition["abatementDateTime"]),
    }


def _observation_fields(observation: JsonValue) -> dict[str, str]:
    # `value[x]` is a choice type: the first key present takes precedence, even when it is null.
    quantity = observation["valueQuantity"]
    string = observation["valueString"]
    concept_display = primary_coding(observation["valueCodeableConcept"])["display"]
    value_text = f"if({string.is_absent}, {concept_display.text}, {string.text})"
    return _fact_fields(observation, "observation_id") | {
        "category": primary_coding(observation["category"][0])["code"].text,
        "value_quantity": to_raw_text(quantity["value"], schemas.DOUBLE),
        "value_unit": quantity["unit"].text,
        "value_string": f"if({quantity.is_object} OR NOT {quantity.is_absent}, NULL, {value_text})",
        "effective_date": observation["effectiveDateTime"].text,
    }


_FIELDS = {
    "patients": _patient_fields,
    "conditions": _condition_fields,
    "observations": _observation_fields,
}


def extract_raw_fields(table: str, resource: JsonValue) -> dict[str, str]:
    """Return a raw text expression for each source column of `table`, in schema order."""
    return _FIELDS[table](resource)

"""Structural validation rules that a resource must pass before it can be flattened.

Only the fields read during flattening are checked, and a missing key is always valid.
"""

from typing import NamedTuple

from chartlake.functions.json_values import JsonValue
from chartlake.functions.resource_fields import (
    ETHNICITY_URL,
    RACE_URL,
    primary_coding,
    url_contains,
)

_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


class ShapeRule(NamedTuple):
    """A field check. `holds` tests the common case first, so a valid field costs one lookup."""

    value: JsonValue
    expected: str
    holds: str


def _expect_object(value: JsonValue) -> ShapeRule:
    return ShapeRule(value, "an object", f"({value.is_object} OR {value.is_absent})")


def _expect_string_or_null(value: JsonValue) -> ShapeRule:
    return ShapeRule(value, "a string", f"({value.is_string} OR {value.text} IS NULL)")


def _expect_first_element_object(value: JsonValue) -> ShapeRule:
    is_empty = f"coalesce({value.json}, 'null') IN {_EMPTY_VALUES}"
    return ShapeRule(
        value, "a list of objects", f"({value[0].is_object} OR {is_empty})"
    )


def _expect_object_array(value: JsonValue) -> ShapeRule:
    all_objects = f"forall({value.outline}, item -> item IS NOT NULL)"
    return ShapeRule(
        value, "a list of objects", f"coalesce({all_objects}, {value.is_absent})"
    )


def _expect_concept(value: JsonValue) -> ShapeRule:
    is_uncoded = (
        f"{value.is_object} AND {_expect_first_element_object(value['coding']).holds}"
    )
    is_valid = (
        f"({primary_coding(value).is_object} OR {value.is_absent} OR ({is_uncoded}))"
    )
    return ShapeRule(value, "a concept", is_valid)


def _expect_concept_array(value: JsonValue) -> ShapeRule:
    is_uncoded = f"{_expect_first_element_object(value).holds} AND {_expect_concept(value[0]).holds}"
    return ShapeRule(
        value,
        "a list of concepts",
        f"{primary_coding(value[0]).is_object} OR ({is_uncoded})",
    )


def _expect_subject_reference(value: JsonValue) -> ShapeRule:
    reference = value["reference"]
    has_no_reference = f"{_expect_object(value).holds} AND {reference.text} IS NULL"
    return ShapeRule(
        value, "a link to a patient", f"{reference.is_string} OR ({has_no_reference})"
    )


def _patient_rules(patient: JsonValue) -> list[ShapeRule]:
    extensions = patient["extension"]
    extension = JsonValue("x")
    is_demographic = f"({url_contains(extension, RACE_URL)} OR {url_contains(extension, ETHNICITY_URL)})"
    children_valid = f"(NOT {is_demographic} OR {_expect_object_array(extension['extension']).holds})"
    is_valid = f"{extension['url'].is_absent} OR ({extension['url'].is_string} AND {children_valid})"
    return [
        _expect_object_array(extensions),
        ShapeRule(
            extensions, "well formed", f"forall({extensions.elements}, x -> {is_valid})"
        ),
        _expect_first_element_object(patient["address"]),
        _expect_string_or_null(patient["birthDate"]),
        _expect_string_or_null(patient["deceasedDateTime"]),
    ]


def _condition_rules(condition: JsonValue) -> list[ShapeRule]:
    return [
        _expect_concept(condition["code"]),
        _expect_concept(condition["clinicalStatus"]),
        _expect_subject_reference(condition["subject"]),
        _expect_string_or_null(condition["onsetDateTime"]),
        _expect_string_or_null(condition["abatementDateTime"]),
    ]


def _observation_rules(observation: JsonValue) -> list[ShapeRule]:
    quantity = observation["valueQuantity"]
    concept_rule = _expect_concept(observation["valueCodeableConcept"])
    is_concept_ignored = (
        f"{quantity.is_object} OR NOT {observation['valueString'].is_absent}"
    )
    return [
        _expect_concept(observation["code"]),
        _expect_concept_array(observation["category"]),
        _expect_subject_reference(observation["subject"]),
        _expect_object(quantity),
        concept_rule._replace(holds=f"{is_concept_ignored} OR {concept_rule.holds}"),
    ]


_RULES = {
    "Observation": _observation_rules,
    "Condition": _condition_rules,
    "Patient": _patient_rules,
}


def _first_rule_violation(resource_name: str, rules: list[ShapeRule]) -> str:
    branches = (
        f"WHEN NOT ({rule.holds}) THEN '{resource_name}{rule.value.path[1:]} is not {rule.expected}'"
        for rule in rules
    )
    return f"CASE {' '.join(branches)} END"


def find_shape_error(resource_type: str, resource: JsonValue) -> str:
    """Return the message for the first structural error in `resource`, or null if it is valid."""
    type_branches = " ".join(
        f"WHEN {resource_type} = '{name}' THEN {_first_rule_violation(name, build_rules(resource))}"
        for name, build_rules in _RULES.items()
    )
    return f"CASE {type_branches} ELSE {_first_rule_violation('resource', [_expect_object(resource)])} END"

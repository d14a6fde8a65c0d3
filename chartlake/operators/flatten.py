"""Flattening of FHIR bundle files into patient, condition and observation records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.clinical import TEMPORARY_ID_PREFIX
from chartlake.functions.conversions import cast_or_null
from chartlake.functions.json_values import JsonValue
from chartlake.functions.resource_fields import RESOURCE_TYPES, extract_raw_fields
from chartlake.operators.bundles import (
    entries_for_tables,
    parse_bundles,
    explode_resources,
)

_RESOURCE = JsonValue("resource")
_ENTRY_KEY = ("object_name", "entry_index")


def _extract_raw_records(files_df: DataFrame, table: str) -> DataFrame:
    fields = extract_raw_fields(table, _RESOURCE)
    return explode_resources(files_df, table).selectExpr(
        *_ENTRY_KEY, *(f"{expr} AS {name}" for name, expr in fields.items())
    )


def select_raw_columns(
    files_df: DataFrame, tables: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select raw `columns` from the resources of `tables`, with null where a table lacks one."""
    fields = {
        RESOURCE_TYPES[table]: extract_raw_fields(table, _RESOURCE) for table in tables
    }

    def build_case_expr(column: str) -> str:
        cases = (
            f"WHEN '{resource_type}' THEN {f[column]}"
            for resource_type, f in fields.items()
            if column in f
        )
        return f"CASE resource_type {' '.join(cases)} END AS {column}"

    select_exprs = (*_ENTRY_KEY, "resource_type", *map(build_case_expr, columns))
    return explode_resources(files_df, *tables).selectExpr(*select_exprs)


def flatten_patients(files_df: DataFrame) -> DataFrame:
    """Return one row per Patient. Dates remain strings to preserve partial dates."""
    deceased = F.expr(cast_or_null("deceased", schemas.BOOLEAN))
    return _extract_raw_records(files_df, "patients").withColumn("deceased", deceased)


def flatten_conditions(files_df: DataFrame) -> DataFrame:
    """Return one row per Condition. Dates remain strings to preserve partial dates."""
    return _extract_raw_records(files_df, "conditions")


def flatten_observations(files_df: DataFrame) -> DataFrame:
    """Return one row per Observation, with its effective time as both raw text and a timestamp."""
    return (
        _extract_raw_records(files_df, "observations")
        .withColumnRenamed("effective_date", "effective_text")
        .withColumns(
            {
                "value_quantity": F.expr(
                    cast_or_null("value_quantity", schemas.DOUBLE)
                ),
                "effective_date": F.expr(
                    cast_or_null("effective_text", schemas.TIMESTAMP)
                ),
            }
        )
    )


def flatten_components(files_df: DataFrame) -> DataFrame:
    """Return one row per panel component, such as systolic and diastolic blood pressure."""
    panel_fields = extract_raw_fields("observations", _RESOURCE)
    component = JsonValue("component")
    component_fields = extract_raw_fields("observations", component)
    return (
        explode_resources(files_df, "observations")
        .filter(_RESOURCE["component"].is_array)
        .selectExpr(
            *_ENTRY_KEY,
            f"{panel_fields['observation_id']} AS observation_id",
            f"{panel_fields['patient_id']} AS patient_id",
            f"{panel_fields['code']} AS panel_code",
            f"{cast_or_null(panel_fields['effective_date'], schemas.TIMESTAMP)} AS effective_date",
            f"{_RESOURCE['component'].elements} AS components",
        )
        .selectExpr("*", "posexplode(components) AS (component_index, component)")
        .filter(component.is_object)
        .selectExpr(
            *_ENTRY_KEY,
            "component_index",
            "observation_id",
            "patient_id",
            "panel_code",
            f"{component_fields['code']} AS code",
            f"{component_fields['code_display']} AS code_display",
            f"{cast_or_null(component_fields['value_quantity'], schemas.DOUBLE)} AS value_quantity",
            f"{component_fields['value_unit']} AS value_unit",
            f"{component_fields['value_string']} AS value_string",
            "effective_date",
        )
    )


def resolve_subjects(files_df: DataFrame) -> DataFrame:
    """Resolve each fact's subject to a patient id, including facts plain flattening would orphan.

    A subject may be the `fullUrl` of a Patient in the same file, a temporary id, or a path with
    a version suffix. Each file is resolved within its own row, so no shuffle is needed.
    """
    resource = JsonValue("e.resource")
    patient_lambda = f"e -> struct(e.full_url AS url, {resource['id'].text} AS id)"
    fact_lambda = f"""e -> struct(e.entry_index AS entry_index, e.resource_type AS resource_type,
        {resource["subject"]["reference"].text} AS reference)"""
    resolve_lambda = f"""f -> CASE
        WHEN f.reference IS NULL THEN struct('missing', string(NULL))
        WHEN array_contains(urls, f.reference)
            THEN struct('full_url', ids[int(array_position(urls, f.reference)) - 1])
        WHEN startswith(f.reference, '{TEMPORARY_ID_PREFIX}')
            THEN struct('urn', substring(f.reference, {len(TEMPORARY_ID_PREFIX) + 1}))
        ELSE struct('path', substring_index(substring_index(f.reference, '/_history/', 1), '/', -1))
        END"""
    result_lambda = """(f, found) -> struct(f, found.col1 AS resolved_by, found.col2 AS patient_id,
        coalesce(array_contains(ids, found.col2), false) AS in_file)"""
    return (
        parse_bundles(files_df)
        .selectExpr(
            "object_name",
            f"transform({entries_for_tables('conditions', 'observations')}, {fact_lambda}) AS facts",
            f"transform({entries_for_tables('patients')}, {patient_lambda}) AS patients",
        )
        # The generator prevents Spark from recomputing the patient arrays for every fact.
        .selectExpr(
            "*", "inline(array(struct(patients.url, patients.id))) AS (urls, ids)"
        )
        .selectExpr(
            "*",
            f"inline(zip_with(facts, transform(facts, {resolve_lambda}), {result_lambda}))",
        )
        .select("object_name", "f.*", "resolved_by", "patient_id", "in_file")
    )


def _raw_array_expr(table: str) -> str:
    fields = extract_raw_fields(table, JsonValue("e.resource"))
    field_exprs = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    return f"transform({entries_for_tables(table)}, e -> struct({field_exprs}))"


def _typed_array_expr(table: str) -> str:
    fields = schemas.record_fields(table)
    cast_exprs = ", ".join(
        f"{cast_or_null(f'sent.{f.name}', f.dataType)} AS {f.name}" for f in fields
    )
    return f"transform(sent_{table}, sent -> struct({cast_exprs}))"


def _first_violation_expr(table: str) -> str:
    cases = []
    for field in schemas.record_fields(table):
        name, label = field.name, f"{table}.{field.name}"
        if name in schemas.required_columns(table):
            cases.append(f"WHEN sent.{name} IS NULL THEN '{label} is missing'")
        elif field.dataType != schemas.STRING:
            cast_failed = f"typed.{name} IS NULL AND sent.{name} IS NOT NULL"
            cases.append(f"WHEN {cast_failed} THEN '{label} is invalid'")
    violation_lambda = f"(sent, typed) -> CASE {' '.join(cases)} END"
    return f"array_min(zip_with(sent_{table}, {table}, {violation_lambda}))"


def records_by_file(files_df: DataFrame) -> DataFrame:
    """Extract the records and load metadata from each file in a single pass.

    Adds an array of typed records per clinical table; a `reason` if the file cannot be parsed;
    a `violation` if a record fails schema validation; and the minimum and maximum observation time
    as strings. `content` is retained only for files with a reason or a violation.
    """
    tables = list(schemas.CLINICAL_TABLES)
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    observation_dates = "array_remove(sent_observations.effective_date, '')"
    return (
        parse_bundles(files_df)
        .selectExpr(
            "*", *(f"{_raw_array_expr(table)} AS sent_{table}" for table in tables)
        )
        .selectExpr(
            "*", *(f"{_typed_array_expr(table)} AS {table}" for table in tables)
        )
        .selectExpr(
            "*",
            f"coalesce({', '.join(map(_first_violation_expr, tables))}) AS violation",
        )
        .selectExpr(
            *passthrough_columns,
            "reason",
            "violation",
            "if(coalesce(reason, violation) IS NULL, NULL, content) AS content",
            f"array_min({observation_dates}) AS observation_date_min",
            f"array_max({observation_dates}) AS observation_date_max",
            *(f"bigint(size({table})) AS {table}_count" for table in tables),
            *tables,
        )
    )


def aggregate_load_totals(file_records_df: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of `records_by_file` by `key`, reporting one violation if any exist."""
    return file_records_df.groupBy(key).agg(
        F.expr("count_if(reason IS NULL) AS files_processed"),
        F.expr("count(reason) AS files_failed"),
        *(
            F.expr(f"sum({table}_count) AS {table}_count")
            for table in schemas.CLINICAL_TABLES
        ),
        F.expr("min(observation_date_min) AS observation_date_min"),
        F.expr("max(observation_date_max) AS observation_date_max"),
        F.expr("min(concat(violation, ' in ', object_name)) AS violation"),
    )

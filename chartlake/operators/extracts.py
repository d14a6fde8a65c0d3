"""Exports of the latest clinical records as FHIR bundles or pseudonymized tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    conv,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from chartlake import schemas
from chartlake.functions.clinical import is_finite
from chartlake.functions.resource_fields import ETHNICITY_URL, RACE_URL, RESOURCE_TYPES
from chartlake.operators.record_sets import RecordSet, summarize_tables
from chartlake.operators.running import with_rank
from chartlake.operators.versions import latest_rows
from chartlake.sources.json_lines import LOSSLESS_JSON_OPTIONS

_US_CORE_BASE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/"
_IDENTIFYING_COLUMNS = ("city", "postal_code", "value_string", *schemas.LINEAGE_COLUMNS)


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(key) for key, value in fields.items()))


def _build_codeable_concept(**coding: str) -> Column:
    return _build_struct(
        coding=array(_build_struct(**{key: col(name) for key, name in coding.items()}))
    )


def _build_demographic_extension(url: str, column: str) -> Column:
    text = _build_struct(url=lit("text"), valueString=col(column))
    return when(
        isnotnull(column),
        _build_struct(url=lit(_US_CORE_BASE_URL + url), extension=array(text)),
    )


def _build_resource_fields(table: str) -> dict[str, Column]:
    """Build the FHIR resource fields other than type and id. Null fields are not serialized."""
    if table == "patients":
        extensions = _build_demographic_extension(
            RACE_URL, "race"
        ), _build_demographic_extension(ETHNICITY_URL, "ethnicity")
        address = _build_struct(
            city=col("city"), state=col("state"), postalCode=col("postal_code")
        )
        return {
            "extension": array_compact(array(*extensions)),
            "gender": col("gender"),
            "birthDate": col("birth_date"),
            "deceasedDateTime": col("deceased_date"),
            "deceasedBoolean": when(isnull("deceased_date"), col("deceased")),
            "address": array(address),
        }
    common_fields = {
        "subject": _build_struct(reference=concat(lit("Patient/"), "patient_id")),
        "code": _build_codeable_concept(code="code", display="code_display"),
    }
    if table == "conditions":
        return common_fields | {
            "clinicalStatus": _build_codeable_concept(code="clinical_status"),
            "onsetDateTime": col("onset_date"),
            "abatementDateTime": col("abatement_date"),
        }
    finite_value = when(is_finite("value_quantity"), col("value_quantity"))
    has_quantity = finite_value.isNotNull() | isnotnull("value_unit")
    return common_fields | {
        "category": array(_build_codeable_concept(code="category")),
        "effectiveDateTime": col("effective_date"),
        "valueQuantity": when(
            has_quantity, _build_struct(value=finite_value, unit=col("value_unit"))
        ),
        "valueString": when(~has_quantity, col("value_string")),
    }


def build_patient_bundles(tables: RecordSet, page_size: int = 1000) -> DataFrame:
    """Paginate each patient's latest records, with each page's FHIR bundle in `content`.

    Entries are ordered by type and id, and the records round-trip through ingestion. Ranking is
    distributed across tasks for patients with many records, and entries are collected per page
    rather than per patient.
    """

    def build_entries(table: str, df: DataFrame) -> DataFrame:
        key = col(schemas.id_column(table))
        resource = _build_struct(
            resourceType=lit(RESOURCE_TYPES[table]),
            id=key,
            **_build_resource_fields(table),
        )
        return latest_rows(df).select(
            "patient_id",
            lit(list(RESOURCE_TYPES).index(table)).alias("kind"),
            key.alias("id"),
            to_json(_build_struct(resource=resource), LOSSLESS_JSON_OPTIONS).alias(
                "entry"
            ),
        )

    ranked_df = with_rank(
        summarize_tables(tables, build_entries), ["patient_id"], ["kind", "id"], "place"
    )
    return (
        ranked_df.groupBy(
            "patient_id", expr(f"int((place - 1) DIV {page_size} + 1) AS page")
        )
        .agg(sort_array(collect_list(struct("place", "id", "entry"))).alias("entries"))
        .selectExpr(
            "patient_id",
            "page",
            "size(entries) AS entry_count",
            "entries[0].id AS first_id",
            "element_at(entries, -1).id AS last_id",
            """concat('{"resourceType":"Bundle","type":"collection","entry":[',
                      array_join(entries.entry, ','), ']}') AS content""",
        )
    )


def pseudonymize_table(table: str, df: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize a table's latest rows, dropping city, postal code, free text and lineage.

    Ids are replaced with hashes keyed by `secret`. All dates and timestamps of a patient are
    shifted back by the same offset of 1 to 365 days, which preserves the intervals between them.
    """
    if not secret:
        raise ValueError("Without a secret, anyone could recompute the pseudonyms.")

    def hash_column(scope: str, column: str) -> Column:
        return sha2(concat(lit(f"{secret}:{scope}:"), column), 256)

    shift_hash = conv(substring(hash_column("shift", "patient_id"), 1, 8), 16, 10).cast(
        "long"
    )
    shift_days = (1 + shift_hash % 365).cast("int")
    key = schemas.id_column(table)
    masked_columns = {
        key: hash_column(table, key),
        "patient_id": hash_column("patients", "patient_id"),
    }
    for field in schemas.record_fields(table):
        if field.dataType == schemas.DATE:
            masked_columns[field.name] = date_sub(field.name, shift_days)
        elif field.dataType == schemas.TIMESTAMP:
            masked_columns[field.name] = col(field.name) - make_dt_interval(shift_days)
    return latest_rows(df).withColumns(masked_columns).drop(*_IDENTIFYING_COLUMNS)

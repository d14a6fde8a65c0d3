"""Extract FHIR resources from a DataFrame of bundle files (`object_name`, `content`).

Each file is parsed and validated within its own row, so file contents are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartlake.functions.json_values import (
    MAX_VARIANT_BYTES,
    JsonDocument,
    JsonValue,
    with_pushdown_barrier,
)
from chartlake.functions.resource_fields import RESOURCE_TYPES
from chartlake.functions.resource_shapes import find_shape_error
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.running import with_rank

BUNDLE_SUFFIX = ".json"

_BUNDLE = JsonDocument("content")
_ENTRY = _BUNDLE.root["entry"]


def filter_bundle_files(files: DataFrame) -> DataFrame:
    """Keep files whose names end in `.json`. This excludes `.JSON` and `.json.tmp`."""
    return files.filter(f"endswith(object_name, '{BUNDLE_SUFFIX}')")


def rank_files(
    files: DataFrame, partition_by: Sequence[str], max_files: int | None
) -> DataFrame:
    """Return the first `max_files` bundle files by name in each group, with their `file_rank`.

    A limit of 0 or None keeps all bundle files. Only names are sorted, never contents.
    """
    if max_files is not None and max_files < 0:
        raise ValueError(f"max_files must not be negative, got {max_files}")
    names = filter_bundle_files(files).select(*partition_by, "object_name")
    ranks = with_rank(
        names, partition_by, ["object_name"], "file_rank", limit=max_files or None
    )
    return files.join(broadcast_if_small(ranks.drop(*partition_by)), "object_name")


def describe_documents(files: DataFrame) -> DataFrame:
    """Replace `content` with `is_json_object`, `document_type` and `entry_count`."""
    passthrough_columns = [column for column in files.columns if column != "content"]
    return (
        files.selectExpr("*", _BUNDLE.parse_around_attachments)
        .selectExpr("*", f"{_BUNDLE.is_one_object} AS is_json_object")
        .selectExpr(
            *passthrough_columns,
            "is_json_object",
            f"if(is_json_object, {_BUNDLE.root['resourceType'].string}, NULL) AS document_type",
            f"if(is_json_object, array_size({_ENTRY.outline}), NULL) AS entry_count",
        )
    )


def parse_bundles(files: DataFrame) -> DataFrame:
    """Parse each bundle file into `entries`, with a failure `reason` that is null on success.

    Parsing is all-or-nothing per file: a failed file has no entries. Attachments may be of any
    length in resources other than patients, conditions and observations.
    """
    raw_entries_sql = _ENTRY.read_as(
        "array<struct<fullUrl: binary, resource: variant>>"
    )
    entries_sql = f"""transform({raw_entries_sql}, (e, i) -> named_struct(
        'entry_index', i,
        'is_object', e IS NOT NULL,
        'full_url', string(e.fullUrl),
        'resource_type', {JsonValue("e.resource")["resourceType"].text},
        'resource', e.resource))"""
    resource = JsonValue("e.resource")
    resource_error_sql = f"""if(
        {_BUNDLE.lost_a_string(resource)} AND {_resource_type_predicate(*RESOURCE_TYPES)},
        concat(e.resource_type, ' holds a string that is too long to parse'),
        {find_shape_error("e.resource_type", resource)})"""
    read_error_sql = (
        "read_error" if "read_error" in files.columns else "'file has no content'"
    )
    entry_errors_sql = f"""transform(entries, e -> concat(
        if(e.is_object, {resource_error_sql}, 'element is not an object'), ' in entry ', e.entry_index))"""
    reason_sql = f"""CASE
        WHEN content IS NULL THEN {read_error_sql}
        WHEN {_BUNDLE.parsed} IS NULL AND octet_length(content) > {MAX_VARIANT_BYTES}
            THEN 'content is too large to parse even without attachments, or is not JSON'
        WHEN NOT {_BUNDLE.is_one_object} THEN 'content is not exactly one JSON object'
        WHEN entries IS NULL AND NOT {_ENTRY.is_absent} THEN 'entry is not a list'
        ELSE get(filter({entry_errors_sql}, p -> p IS NOT NULL), 0) END"""
    return (
        filter_bundle_files(files)
        .selectExpr("*", _BUNDLE.parse_around_attachments)
        .selectExpr("*", f"{entries_sql} AS entries")
        .selectExpr("*", with_pushdown_barrier(reason_sql, "reason"))
        .selectExpr(
            *files.columns,
            "reason",
            "if(reason IS NULL AND entries IS NOT NULL, entries, array()) AS entries",
        )
    )


def _resource_type_predicate(*tables: str) -> str:
    types = ", ".join(f"'{RESOURCE_TYPES[table]}'" for table in tables)
    return f"e.resource_type IN ({types})"


def entries_for_tables(*tables: str) -> str:
    """Return SQL that filters a parsed file's `entries` to the resource types of `tables`."""
    return f"filter(entries, e -> {_resource_type_predicate(*tables)})"


def failed_files(files: DataFrame) -> DataFrame:
    """Return the bundle files that fail to parse, each with its `reason`."""
    return parse_bundles(files).filter("reason IS NOT NULL").drop("entries")


def explode_resources(files: DataFrame, *tables: str) -> DataFrame:
    """Explode valid bundles into one row per entry, keeping the resource types of `tables`."""
    return parse_bundles(files).selectExpr(
        "object_name", f"inline({entries_for_tables(*tables)})"
    )


def route_resources(files: DataFrame) -> DataFrame:
    """Return every Patient, Condition and Observation as JSON text. Other types are dropped."""
    return explode_resources(files, *RESOURCE_TYPES).selectExpr(
        "object_name",
        "entry_index",
        "resource_type",
        f"{JsonValue('resource')['id'].text} AS resource_id",
        "to_json(resource) AS resource",
    )


def dry_run_parse(files: DataFrame, max_files: int | None) -> DataFrame:
    """Parse only the first `max_files` bundle files and count each file's resources by type."""
    return parse_bundles(rank_files(files, [], max_files)).selectExpr(
        "object_name",
        "int(file_rank) AS file_rank",
        "reason IS NOT NULL AS failed",
        *(
            f"bigint(size({entries_for_tables(table)})) AS {resource_type.lower()}_count"
            for table, resource_type in RESOURCE_TYPES.items()
        ),
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count resources and files by resource type, top-level field and the field's JSON type.

    Files that fail schema validation are included, since the profile is meant to expose those
    mismatches. Field types are deduplicated within each file's row, so only partial aggregates
    are shuffled, not file names.
    """
    resource = JsonValue("e.resource")
    typed_entries_sql = f"""transform({_ENTRY.read_as("array<struct<resource: variant>>")}, e -> struct(
        {resource["resourceType"].string} AS resource_type,
        map_entries({resource.read_as("map<string, variant>")}) AS fields))"""
    field_types_sql = f"""flatten(transform(
        filter({typed_entries_sql}, r -> r.fields IS NOT NULL),
        r -> transform(r.fields, f -> struct(
            r.resource_type AS resource_type,
            f.key AS field,
            {JsonValue("f.value").type_name} AS json_type))))"""
    return (
        filter_bundle_files(files)
        .selectExpr("content", _BUNDLE.parse_around_attachments)
        .selectExpr(
            with_pushdown_barrier(
                f"if({_BUNDLE.is_one_object}, {field_types_sql}, NULL)", "shapes"
            )
        )
        .selectExpr(
            "stack(2, false, shapes, true, array_distinct(shapes)) AS (per_file, shapes)"
        )
        .selectExpr("per_file", "inline(shapes)")
        .groupBy("resource_type", "field", "json_type")
        .agg(
            expr("count_if(NOT per_file) AS resource_count"),
            expr("count_if(per_file) AS file_count"),
        )
    )

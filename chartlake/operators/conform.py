"""Validation and type casting of flat records (`record_id`, `batch_id`, `table_name`, `payload`)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from chartlake import schemas
from chartlake.functions.conversions import to_raw_text, cast_or_null
from chartlake.functions.json_values import JsonDocument, with_pushdown_barrier
from chartlake.operators.joins import broadcast_if_small
from chartlake.session import checkpoint

_PAYLOAD = JsonDocument("payload")
_ENVELOPE_COLUMNS = schemas.STAGED_RECORDS.names

# A column shared by several tables has the same type and required status in all of them.
_FIELDS = {
    f.name: f for table in schemas.CLINICAL_TABLES for f in schemas.record_fields(table)
}
_REQUIRED_COLUMNS = {
    name
    for table in schemas.CLINICAL_TABLES
    for name in schemas.required_columns(table)
}


def _table_has_column_expr(column: str) -> str:
    tables = (
        f"'{name}'"
        for name, schema in schemas.CLINICAL_TABLES.items()
        if column in schema.names
    )
    return f"table_name IN ({', '.join(tables)})"


def _raw_field_expr(field: StructField) -> str:
    text_expr = to_raw_text(_PAYLOAD.root[field.name], field.dataType)
    return (
        f"if({_table_has_column_expr(field.name)}, {text_expr}, NULL) AS {field.name}"
    )


def _field_error_expr(field: StructField) -> str:
    name = field.name
    is_required = _table_has_column_expr(name) if name in _REQUIRED_COLUMNS else "false"
    if field.dataType == schemas.STRING:
        is_invalid = f"substring({name}, 1, 1) IN ('{{', '[') AND NOT {_PAYLOAD.root[name].is_string}"
    else:
        is_invalid = f"typed.{name} IS NULL"
    error_expr = f"if({name} IS NULL, if({is_required}, 'missing', NULL), if({is_invalid}, 'invalid', NULL))"
    return f"struct('{name}' AS column_name, {error_expr} AS problem)"


def validate_records(staged_df: DataFrame) -> DataFrame:
    """Return each record with its validation `problems` and the typed columns of all three tables.

    Columns that do not belong to the record's table are null. This is a stateless projection, so
    it also works on streaming DataFrames.
    """
    cast_exprs = ", ".join(
        f"{cast_or_null(name, f.dataType)} AS {name}" for name, f in _FIELDS.items()
    )
    errors_expr = f"""if(
        {_table_has_column_expr("patient_id")} AND {_PAYLOAD.is_one_object},
        filter(array({", ".join(map(_field_error_expr, _FIELDS.values()))}), p -> p.problem IS NOT NULL),
        array(struct('*' AS column_name, 'malformed' AS problem)))"""
    return (
        staged_df.selectExpr("*", _PAYLOAD.parse)
        .selectExpr("*", *map(_raw_field_expr, _FIELDS.values()))
        .selectExpr("*", f"struct({cast_exprs}) AS typed")
        .selectExpr(
            *_ENVELOPE_COLUMNS,
            with_pushdown_barrier(
                f"struct({errors_expr} AS problems, typed)", "checked"
            ),
        )
        .selectExpr(*_ENVELOPE_COLUMNS, "checked.problems", "checked.typed.*")
    )


def find_schema_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row per missing or wrongly typed value, and one per malformed record."""
    violations_df = validate_records(staged_df).selectExpr(
        *_ENVELOPE_COLUMNS, "inline(problems)"
    )
    return violations_df.select(
        "record_id", "column_name", "batch_id", "table_name", "problem"
    )


def _select_table_records(validated_df: DataFrame, table: str) -> DataFrame:
    columns = [field.name for field in schemas.record_fields(table)]
    return validated_df.filter(f"table_name = '{table}'").selectExpr(
        "record_id", "batch_id", *columns
    )


def valid_records(staged_df: DataFrame, table: str) -> DataFrame:
    """Return the valid typed records for `table`, even if their batch contains invalid records."""
    return _select_table_records(
        validate_records(staged_df).filter("size(problems) = 0"), table
    )


def find_rejected_batches(validated_df: DataFrame) -> DataFrame:
    """Return each `batch_id` that failed validation, with its first error as `violation`."""
    first_error = "min(struct(record_id, problems[0].column_name AS name, problems[0].problem AS kind))"
    message = "format_string('%s is %s in record %d', first.name, first.kind, first.record_id)"
    return (
        validated_df.filter("size(problems) > 0")
        .groupBy("batch_id")
        .agg(expr(f"{first_error} AS first"))
        .selectExpr("batch_id", f"{message} AS violation")
    )


def accepted_records(
    validated_df: DataFrame, rejected_batches_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the typed records per table, excluding the batches in `rejected_batches_df`."""
    accepted_df = validated_df.join(rejected_batches_df, "batch_id", "anti")
    return {
        table: _select_table_records(accepted_df, table)
        for table in schemas.CLINICAL_TABLES
    }


def filter_valid_batches(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Return the typed records per table, excluding any batch that contains an invalid record."""
    validated_df = checkpoint(validate_records(staged_df).drop("payload"))
    return accepted_records(
        validated_df, broadcast_if_small(find_rejected_batches(validated_df))
    )

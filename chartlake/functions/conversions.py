"""Strict conversion of raw source values to the column types of the clinical tables.

A plain cast is too lenient for a load: it trims whitespace, and parses `2020` as a date and `yes`
as true. These conversions return null unless the text matches the expected format exactly.
"""

from pyspark.sql.types import DataType

from chartlake import schemas
from chartlake.functions.json_values import JsonValue

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?"
_UTC_OFFSET_PATTERN = rf"(Z|[+-]{_HOUR_MINUTE_PATTERN})"

TYPE_PATTERNS = {
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP: rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?",
    schemas.DOUBLE: r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?",
    schemas.BOOLEAN: "(true|false)",
}


def to_raw_text(value: JsonValue, data_type: DataType) -> str:
    """Return a JSON value as text for validation. Quotes are kept where they make it invalid."""
    if data_type == schemas.DOUBLE:
        # A number that overflows a double reads back as `Infinity`, which would fail validation.
        return f"coalesce({value.string}, replace({value.text}, 'Infinity', '1e999'))"
    return value.json if data_type == schemas.BOOLEAN else value.text


def cast_or_null(raw_text: str, data_type: DataType) -> str:
    """Cast `raw_text` to `data_type`, or to null if it is invalid. Timestamps default to UTC."""
    if data_type == schemas.STRING:
        return raw_text
    cast_expr = f"try_cast({raw_text} AS {data_type.simpleString()})"
    if data_type == schemas.TIMESTAMP:
        cast_expr = f"coalesce({cast_expr}, {_cast_large_offset_timestamp(raw_text)})"
    return rf"if({raw_text} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', {cast_expr}, NULL)"


def _cast_large_offset_timestamp(raw_text: str) -> str:
    """Apply the UTC offset manually: RFC 3339 allows up to 23:59, Spark's cast only 18:00."""
    local_time = (
        f"try_cast(substring({raw_text}, 1, length({raw_text}) - 6) AS timestamp)"
    )
    return (
        f"{local_time} - try_cast(substring({raw_text}, -6) AS INTERVAL HOUR TO MINUTE)"
    )

"""Explicit table schemas. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


PATIENTS = schema(
    patient_id=STRING,
    birth_date=DATE,
    gender=STRING,
    race=STRING,
    ethnicity=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    deceased=BOOLEAN,
    deceased_date=DATE,
    run_id=STRING,
    loaded_at=TIMESTAMP,
)
CONDITIONS = schema(
    condition_id=STRING,
    patient_id=STRING,
    code=STRING,
    code_display=STRING,
    clinical_status=STRING,
    onset_date=DATE,
    abatement_date=DATE,
    run_id=STRING,
    loaded_at=TIMESTAMP,
)
OBSERVATIONS = schema(
    observation_id=STRING,
    patient_id=STRING,
    code=STRING,
    code_display=STRING,
    category=STRING,
    value_quantity=DOUBLE,
    value_unit=STRING,
    value_string=STRING,
    effective_date=TIMESTAMP,
    run_id=STRING,
    loaded_at=TIMESTAMP,
)

LOAD_RUNS = schema(
    run_id=STRING,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    status=STRING,
    source_bucket=STRING,
    source_prefix=STRING,
    files_processed=LONG,
    patients_loaded=LONG,
    conditions_loaded=LONG,
    observations_loaded=LONG,
    error_message=STRING,
    parameters=STRING,
)
RUN_COMPLETIONS = schema(
    completion_id=LONG,
    run_id=STRING,
    completed_at=TIMESTAMP,
    status=STRING,
    files_processed=LONG,
    patients_loaded=LONG,
    conditions_loaded=LONG,
    observations_loaded=LONG,
    error_message=STRING,
)
RUN_METRICS = schema(
    run_id=STRING,
    created_at=TIMESTAMP,
    files_processed=LONG,
    files_failed=LONG,
    patients_count=LONG,
    conditions_count=LONG,
    observations_count=LONG,
    observation_date_min=STRING,
    observation_date_max=STRING,
    processing_duration_seconds=DOUBLE,
)
QC_SUMMARY = schema(
    run_id=STRING,
    created_at=TIMESTAMP,
    files_processed=LONG,
    files_failed=LONG,
    success_rate=DOUBLE,
    patients_count=LONG,
    conditions_count=LONG,
    observations_count=LONG,
    conditions_per_patient=DOUBLE,
    observations_per_patient=DOUBLE,
    observation_date_min=STRING,
    observation_date_max=STRING,
    processing_duration_seconds=DOUBLE,
    records_per_second=DOUBLE,
)
QUARANTINE = schema(
    object_name=STRING,
    source_prefix=STRING,
    reason=STRING,
    content=STRING,
    run_id=STRING,
)
FILE_OUTCOMES = schema(object_name=STRING, outcome=STRING, run_id=STRING)

BUNDLE_FILES = schema(
    object_name=STRING, source_prefix=STRING, uploaded_at=TIMESTAMP, content=STRING
)
STAGED_RECORDS = schema(
    record_id=LONG, batch_id=LONG, table_name=STRING, payload=STRING
)
REJECTED_RECORDS = schema(
    STAGED_RECORDS,
    problems=ArrayType(schema(column_name=STRING, problem=STRING)),
    run_id=STRING,
)

REFERENCE_RANGES = schema(
    range_id=LONG,
    code=STRING,
    value_unit=STRING,
    gender=STRING,
    age_from=INT,
    age_to=INT,
    low_value=DOUBLE,
    high_value=DOUBLE,
)
UNIT_CONVERSIONS = schema(
    code=STRING, from_unit=STRING, to_unit=STRING, factor=DOUBLE, addend=DOUBLE
)
CODE_PARENTS = schema(code=STRING, parent_code=STRING)

CLINICAL_TABLES = {
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
}
LINEAGE_COLUMNS = ("run_id", "loaded_at")
# Streamed records are also stored with their source file. This column is not exposed to analyses.
SOURCE_METADATA = schema(source_file=STRING)

INPUT_TABLES = CLINICAL_TABLES | {
    "bundle_files": BUNDLE_FILES,
    "staged_records": STAGED_RECORDS,
    "load_runs": LOAD_RUNS,
    "run_completions": RUN_COMPLETIONS,
    "run_metrics": RUN_METRICS,
    "reference_ranges": REFERENCE_RANGES,
    "unit_conversions": UNIT_CONVERSIONS,
    "code_parents": CODE_PARENTS,
}


def id_column(table: str) -> str:
    """Return the name of a clinical table's record ID column."""
    return CLINICAL_TABLES[table].names[0]


def required_columns(table: str) -> set[str]:
    """Return the columns that the source system must populate."""
    return {id_column(table), "patient_id"}


def record_fields(table: str) -> list[StructField]:
    """Return a clinical table's source fields, i.e. all except the lineage columns."""
    return [
        field for field in CLINICAL_TABLES[table] if field.name not in LINEAGE_COLUMNS
    ]

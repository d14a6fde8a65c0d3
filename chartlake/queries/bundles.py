"""Queries that parse and ingest bundle files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import bundles, flatten
from chartlake.operators.cohorts import top_by_condition_count
from chartlake.plans.ingest import ingest_deliveries
from chartlake.plans.reports import publish_reports
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset, ensure_parallelism
from chartlake.sources.warehouse import Warehouse

_ENTRY_KEYS = ("object_name", "entry_index")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Dataset(spark, data_dir)["bundle_files"])


def ingest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery as a tracked run and return its ledger row and quality metrics."""
    outcomes = ingest_deliveries(
        Warehouse.scratch(spark), _files(spark, data_dir), str(data_dir)
    )
    return outcomes.drop("error_message")


def bundles_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest all deliveries, publish the five reports, and return the stored risk cohort."""
    warehouse = Warehouse.scratch(spark)
    ingest_deliveries(warehouse, _files(spark, data_dir), str(data_dir))
    return top_by_condition_count(
        publish_reports(warehouse, as_of)["patient_risk_cohort"]
    )


def bundle_sample(
    spark: SparkSession, data_dir: str, max_files: int | None = 100
) -> DataFrame:
    """Dry-run the parser on the first `max_files` files by name, as a check before a full run."""
    return bundles.dry_run_parse(Dataset(spark, data_dir)["bundle_files"], max_files)


def bundle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable files with their content and list them with the failure reason."""
    quarantine = Warehouse.scratch(spark).table("quarantine")
    quarantine.append(
        bundles.failed_files(_files(spark, data_dir)).to(quarantine.schema)
    )
    return quarantine.read().select("object_name", "source_prefix", "reason")


def route_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Patient, Condition and Observation, with the resource as JSON."""
    return bundles.route_resources(_files(spark, data_dir))


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Patient resources into records with race, ethnicity, first address and mortality."""
    return flatten.flatten_patients(_files(spark, data_dir))


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Condition resources into records with patient, first coding, status and dates."""
    return flatten.flatten_conditions(_files(spark, data_dir))


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Observation resources into records with patient, coding, category, value and time."""
    return flatten.flatten_observations(_files(spark, data_dir))


def flatten_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the components of panels such as blood pressure, which flat observations omit."""
    return flatten.flatten_components(_files(spark, data_dir))


def resolve_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fact's subject to a patient id, handling temporary ids and versioned paths."""
    return flatten.resolve_subjects(_files(spark, data_dir))


def resource_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the incoming resource types, fields and JSON types to detect schema drift."""
    return bundles.profile_fields(_files(spark, data_dir))


def patient_race_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the race and ethnicity text from each Patient's US Core extensions."""
    return flatten_patients(spark, data_dir).select(
        *_ENTRY_KEYS, "patient_id", "race", "ethnicity"
    )


def patient_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first address of each Patient."""
    patients = flatten_patients(spark, data_dir)
    return patients.select(*_ENTRY_KEYS, "patient_id", "city", "state", "postal_code")


def patient_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each Patient's deceased flag and date from whichever `deceased[x]` field is set."""
    patients = flatten_patients(spark, data_dir)
    return patients.select(*_ENTRY_KEYS, "patient_id", "deceased", "deceased_date")


def observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each Observation's value as a quantity with a unit, or as text."""
    columns = ("value_quantity", "value_unit", "value_string")
    return flatten_observations(spark, data_dir).select(
        *_ENTRY_KEYS, "observation_id", *columns
    )


def primary_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first coding of each fact's code, clinical status and category."""
    columns = ("code", "code_display", "clinical_status", "category")
    return flatten.select_raw_columns(
        _files(spark, data_dir), ("conditions", "observations"), columns
    )


def subject_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the patient foreign key stored with each fact."""
    fact_tables = ("conditions", "observations")
    return flatten.select_raw_columns(
        _files(spark, data_dir), fact_tables, ["patient_id"]
    )


def clinical_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw, unvalidated birth, death, onset and abatement dates."""
    columns = ("birth_date", "deceased_date", "onset_date", "abatement_date")
    return flatten.select_raw_columns(
        _files(spark, data_dir), ("patients", "conditions"), columns
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed files, failed files and records per delivery."""
    totals = flatten.aggregate_load_totals(
        flatten.records_by_file(_files(spark, data_dir)), "source_prefix"
    )
    return totals.drop("observation_date_min", "observation_date_max", "violation")


def observation_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum observation time per delivery, compared as strings."""
    totals = flatten.aggregate_load_totals(
        flatten.records_by_file(_files(spark, data_dir)), "source_prefix"
    )
    return totals.select(
        "source_prefix", "observation_date_min", "observation_date_max"
    )

"""Row filters shared by reports. Each supports predicate pushdown to the Parquet scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartlake.functions.clinical import (
    ACTIVE,
    RECENT_DAYS,
    VITAL_SIGNS,
    is_finite,
    is_living,
    is_recent,
)


def living_patients(patients: DataFrame) -> DataFrame:
    """Return patient rows with no recorded death."""
    return patients.filter(is_living())


def active_conditions(conditions: DataFrame) -> DataFrame:
    """Return rows with an `active` clinical status, regardless of dates or later loads."""
    return conditions.filter(f"clinical_status = '{ACTIVE}'")


def active_codes(conditions: DataFrame) -> DataFrame:
    """Return `patient_id` and `code` for active rows with a non-null code, keeping duplicates."""
    return (
        active_conditions(conditions)
        .filter("code IS NOT NULL")
        .select("patient_id", "code")
    )


def numeric_observations(observations: DataFrame, *categories: str) -> DataFrame:
    """Return observations with a finite value, optionally filtered to `categories`."""
    numeric = observations.filter(is_finite("value_quantity"))
    return numeric.filter(col("category").isin(*categories)) if categories else numeric


def recent_vitals(
    observations: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return vital signs taken from `days` before `as_of` onward, with or without a value."""
    vitals = observations.filter(f"category = '{VITAL_SIGNS}'")
    return vitals.filter(is_recent("effective_date", as_of, days))

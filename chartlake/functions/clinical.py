"""Clinical definitions shared across reports."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when, year

ACTIVE = "active"
VITAL_SIGNS = "vital-signs"
LABORATORY = "laboratory"

# LOINC codes of the vital signs used in cohort reports.
TEMPERATURE = "8310-5"
HEART_RATE = "8867-4"
SYSTOLIC_PRESSURE = "8480-6"

# A bundle may reference a patient by a temporary id with this prefix instead of `Patient/<id>`.
TEMPORARY_ID_PREFIX = "urn:uuid:"

RECENT_DAYS = 365
MIN_BASELINE_ROWS = 50
OUTLIER_Z = 2.0


@dataclass(frozen=True)
class RiskRules:
    """Active condition count and age thresholds for the risk tiers."""

    high_conditions: int = 5
    high_age: int = 65
    medium_conditions: int = 3

    def tier(self) -> Column:
        """Compute the risk tier from `condition_count` and `age`. Nulls never raise the tier."""
        count = col("condition_count")
        is_high_risk = (count >= self.high_conditions) & (col("age") >= self.high_age)
        return (
            when(is_high_risk, "HIGH")
            .when(count >= self.medium_conditions, "MEDIUM")
            .otherwise("LOW")
        )


DEFAULT_RISK_RULES = RiskRules()


def age_at(as_of: datetime | Column) -> Column:
    """Return the calendar years from `birth_date` to `as_of`, ignoring month, day and death."""
    return year(lit(as_of)) - year("birth_date")


def is_living() -> Column:
    """Check that `deceased` is false or null."""
    return expr("deceased IS NOT TRUE")


def is_male() -> Column:
    return expr("gender <=> 'male'")


def is_finite(column: str) -> Column:
    """Check that a value is not null, infinite or NaN (which Spark sorts above infinity)."""
    return expr(f"{column} > double('-inf') AND {column} < double('inf')")


def is_recent(column: str, as_of: datetime, days: int = RECENT_DAYS) -> Column:
    """Check that a timestamp is at most `days` before `as_of`. There is no upper bound."""
    return col(column) >= lit(as_of - timedelta(days=days))


def outlier_flag(z_score_column: str, threshold: float = OUTLIER_Z) -> Column:
    z = col(z_score_column)
    return when(z > threshold, "HIGH").when(z < -threshold, "LOW").otherwise("NORMAL")

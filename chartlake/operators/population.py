"""Patient demographics and condition prevalence."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lit, when

from chartlake.functions.clinical import age_at
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.selections import (
    active_codes,
    active_conditions,
    living_patients,
)
from chartlake.operators.versions import latest_rows

DEMOGRAPHIC_COLUMNS = ("gender", "race", "ethnicity", "state")


def percent_of_rows(count_column: str, df: DataFrame) -> Column:
    """Return `count_column` as a percentage of the row count of `df`, rounded to two decimals."""
    return F.round(col(count_column) * 100.0 / df.selectExpr("count(*)").scalar(), 2)


def demographic_strata(
    patients: DataFrame, as_of: datetime, group_by: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Compute row count, deceased count and mean age per stratum, without deduplicating reloads."""
    return patients.groupBy(*group_by).agg(
        count("*").alias("patient_count"),
        count_if("deceased").alias("deceased_count"),
        avg(age_at(as_of)).alias("avg_age"),
    )


def summarize_demographics(
    patients: DataFrame, as_of: datetime, group_by: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Return demographic strata with their percentage of the population, largest first."""
    return (
        demographic_strata(patients, as_of, group_by)
        .select(
            *group_by,
            "patient_count",
            percent_of_rows("patient_count", patients).alias("percentage"),
            "deceased_count",
            F.round("avg_age", 1).alias("avg_age"),
        )
        .orderBy(desc("patient_count"), *group_by)
    )


def _distinct_patient_profiles(patients: DataFrame, as_of: datetime) -> DataFrame:
    return patients.select(
        "patient_id", "gender", "race", age_at(as_of).alias("age")
    ).distinct()


def _distinct_active_diagnoses(conditions: DataFrame) -> DataFrame:
    return (
        active_conditions(conditions)
        .select("patient_id", "code", "code_display")
        .distinct()
    )


def patient_conditions(
    patients: DataFrame, conditions: DataFrame, as_of: datetime
) -> DataFrame:
    """Join distinct active diagnoses to distinct patient profiles on `patient_id`."""
    return _distinct_active_diagnoses(conditions).join(
        _distinct_patient_profiles(patients, as_of), "patient_id"
    )


def condition_counts(
    patients: DataFrame, conditions: DataFrame, as_of: datetime, min_patients: int = 10
) -> DataFrame:
    """Aggregate `patient_conditions` by condition, keeping those with at least `min_patients`.

    A patient with conflicting loads has several profiles, and each contributes to the mean age and
    gender counts. Profiles are pre-aggregated per patient to avoid fan-out in the join.
    """
    profile_totals = (
        _distinct_patient_profiles(patients, as_of)
        .groupBy("patient_id")
        .agg(
            expr("sum(age) AS age_sum"),
            expr("count(age) AS ages"),
            expr("count_if(gender = 'male') AS males"),
            expr("count_if(gender = 'female') AS females"),
        )
    )
    return (
        _distinct_active_diagnoses(conditions)
        .withColumnRenamed("code_display", "condition_name")
        .join(profile_totals, "patient_id")
        .groupBy("code", "condition_name")
        .agg(
            expr("count(*) AS patient_count"),
            expr("try_divide(sum(age_sum), sum(ages)) AS avg_patient_age"),
            expr("sum(males) AS male_count"),
            expr("sum(females) AS female_count"),
        )
        .filter(col("patient_count") >= min_patients)
    )


def top_conditions(counts: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top `limit` rows of `condition_counts` by patient count."""
    return counts.orderBy(desc("patient_count"), "code", "condition_name").limit(limit)


def with_prevalence(counts: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `prevalence_pct`. The denominator counts all patient rows, so reloads lower the rate."""
    return counts.select(
        "code",
        "condition_name",
        "patient_count",
        percent_of_rows("patient_count", patients).alias("prevalence_pct"),
        F.round("avg_patient_age", 1).alias("avg_patient_age"),
        "male_count",
        "female_count",
    )


def condition_prevalence(
    patients: DataFrame,
    conditions: DataFrame,
    as_of: datetime,
    min_patients: int = 10,
    limit: int = 25,
) -> DataFrame:
    """Return the most common active conditions with prevalence, mean age and counts by gender."""
    counts = condition_counts(patients, conditions, as_of, min_patients)
    return top_conditions(with_prevalence(counts, patients), limit)


def prevalence_by_stratum(
    patients: DataFrame, conditions: DataFrame, as_of: datetime, age_cutoff: int = 65
) -> DataFrame:
    """Compute the prevalence of each active code among living patients, overall and by dimension.

    Unlike `condition_prevalence`, this deduplicates patients to their latest loaded row.
    """
    age = age_at(as_of)
    age_band = when(age >= age_cutoff, f"{age_cutoff}_plus").when(
        age < age_cutoff, f"under_{age_cutoff}"
    )
    population = living_patients(latest_rows(patients)).select(
        "patient_id",
        *DEMOGRAPHIC_COLUMNS,
        age_band.alias("age"),
        lit("all").alias("all"),
    )

    def count_by_stratum(
        df: DataFrame, keys: list[str], count_column: str
    ) -> DataFrame:
        strata = df.unpivot(
            keys, ["all", *DEMOGRAPHIC_COLUMNS, "age"], "dimension", "stratum"
        )
        return strata.groupBy(*keys, "dimension", "stratum").agg(
            count("*").alias(count_column)
        )

    diagnosed = active_codes(conditions).distinct().join(population, "patient_id")
    counts = count_by_stratum(diagnosed, ["code"], "patient_count")
    stratum_sizes = broadcast_if_small(count_by_stratum(population, [], "population"))
    return null_safe_join(counts, stratum_sizes, ["dimension", "stratum"]).withColumn(
        "prevalence_pct", expr("100D * patient_count / population")
    )

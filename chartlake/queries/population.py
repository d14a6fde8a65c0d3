"""Queries for population demographics and condition prevalence."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.clinical import age_at
from chartlake.operators import population, selections
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset


def patient_demographics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report patient count, share, deaths and mean age by gender, race, ethnicity and state."""
    return population.summarize_demographics(
        Dataset(spark, data_dir)["patients"], as_of
    )


def condition_prevalence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the 25 most common active conditions with prevalence, mean age and gender split."""
    dataset = Dataset(spark, data_dir)
    return population.condition_prevalence(
        dataset["patients"], dataset["conditions"], as_of
    )


def prevalence_by_stratum(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute active code prevalence per stratum of living patients, deduplicating reloads."""
    dataset = Dataset(spark, data_dir)
    return population.prevalence_by_stratum(
        dataset["patients"], dataset["conditions"], as_of
    )


def living_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient rows that are not marked as deceased."""
    return selections.living_patients(Dataset(spark, data_dir)["patients"])


def active_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition rows whose status is active."""
    return selections.active_conditions(Dataset(spark, data_dir)["conditions"])


def patient_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the age in calendar years for each patient row."""
    patients = Dataset(spark, data_dir)["patients"]
    return patients.select("patient_id", "birth_date", age_at(as_of).alias("age"))


def demographic_strata(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the row count, death count and unrounded mean age per demographic stratum."""
    return population.demographic_strata(Dataset(spark, data_dir)["patients"], as_of)


def population_share(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each demographic stratum's percentage of all patient rows."""
    return patient_demographics(spark, data_dir, as_of).drop(
        "deceased_count", "avg_age"
    )


def patient_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each distinct active diagnosis with the patient's gender, race and age."""
    dataset = Dataset(spark, data_dir)
    return population.patient_conditions(
        dataset["patients"], dataset["conditions"], as_of
    )


def condition_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute patient count, mean age and gender split per active condition with 10+ patients."""
    dataset = Dataset(spark, data_dir)
    return population.condition_counts(
        dataset["patients"], dataset["conditions"], as_of
    )


def prevalence_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the prevalence of each active condition with at least 10 patients."""
    patients = Dataset(spark, data_dir)["patients"]
    return population.with_prevalence(
        condition_counts(spark, data_dir, as_of), patients
    )


def top_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 25 active conditions by patient count."""
    most_common = population.top_conditions(condition_counts(spark, data_dir, as_of))
    return most_common.select("code", "condition_name", "patient_count")

"""Risk tiers and cohorts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import cohorts, selections
from chartlake.queries import AS_OF
from chartlake.session import checkpoint
from chartlake.sources.dataset import Dataset
from chartlake.sources.warehouse import Warehouse


def patient_risk_cohort(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the top 100 living patients by active condition count, with vitals and risk tier."""
    return cohorts.risk_cohort(**Dataset(spark, data_dir).clinical(), as_of=as_of)


def risk_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every living patient with condition burden, recent vitals and risk tier."""
    return cohorts.risk_tiers(**Dataset(spark, data_dir).clinical(), as_of=as_of)


def condition_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's active code count and first ten condition names."""
    return cohorts.condition_burden(Dataset(spark, data_dir)["conditions"])


def vitals_pivot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each patient's past-year maximum temperature, heart rate and systolic pressure."""
    return cohorts.vitals_pivot(Dataset(spark, data_dir)["observations"], as_of)


def patient_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every patient row, living or deceased, with condition burden and recent vitals."""
    dataset = Dataset(spark, data_dir)
    patients = cohorts.risk_candidates(
        dataset["patients"], dataset["conditions"], as_of
    )
    return cohorts.with_chart_summary(
        patients, dataset["conditions"], dataset["observations"], as_of
    )


def top_risk_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 100 living patients by active condition count without reading observations."""
    dataset = Dataset(spark, data_dir)
    living = selections.living_patients(dataset["patients"])
    return cohorts.top_by_condition_count(
        cohorts.risk_candidates(living, dataset["conditions"], as_of)
    )


def cohort_funnel(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish a cohort of monitored high-risk patients and return the attrition per criterion."""
    tables = Dataset(spark, data_dir).clinical()
    progress = checkpoint(cohorts.funnel_progress(**tables, as_of=as_of))
    members = progress.filter(progress["last_step"] == len(cohorts.FUNNEL_STEPS))
    Warehouse.scratch(spark).publish("study_cohort", members.select("patient_id"))
    return cohorts.funnel_counts(progress)


def care_gaps(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Find the vital signs not recorded in the past year for medium- and high-risk patients."""
    return cohorts.care_gaps(**Dataset(spark, data_dir).clinical(), as_of=as_of)


def matched_controls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Match each high-risk patient to a low-risk control of the same gender and birth year."""
    dataset = Dataset(spark, data_dir)
    return cohorts.matched_controls(dataset["patients"], dataset["conditions"], as_of)

"""Queries for models trained on the clinical tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.clinical import RECENT_DAYS
from chartlake.models.adjusted_baselines import adjusted_scores
from chartlake.models.lab_anomalies import score_lab_days
from chartlake.models.next_conditions import suggest_conditions
from chartlake.models.patient_scores import imputed_pressure, mortality_scores
from chartlake.models.phenotypes import cluster_phenotypes
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset


def mortality_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score mortality from age, gender and condition burden, as an alternative to fixed tiers."""
    dataset = Dataset(spark, data_dir)
    return mortality_scores(dataset["patients"], dataset["conditions"], as_of)


def impute_vitals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict systolic pressure for every living patient to impute missing values in cohorts."""
    return imputed_pressure(**Dataset(spark, data_dir).clinical(), as_of=as_of)


def adjusted_lab_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lab result against the expected value for the patient's age and gender."""
    dataset = Dataset(spark, data_dir)
    return adjusted_scores(dataset["observations"], dataset["patients"])


def patient_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six phenotypes by their active conditions."""
    return cluster_phenotypes(Dataset(spark, data_dir)["conditions"])


def next_condition_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each patient's five most likely next conditions, holding out the past year."""
    cutoff_date = (as_of - timedelta(days=RECENT_DAYS)).date()
    return suggest_conditions(Dataset(spark, data_dir)["conditions"], cutoff_date)


def multivariate_lab_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each patient's same-day lab results."""
    return score_lab_days(Dataset(spark, data_dir)["observations"])

"""Epidemiology, comorbidity and patient matching."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import (
    communities,
    comorbidity,
    epidemiology,
    linkage,
    similarity,
)
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset


def _read_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["conditions"]


def condition_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping records into continuous episodes per patient and condition."""
    return epidemiology.build_episodes(_read_conditions(spark, data_dir))


def monthly_prevalence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the patients with each condition on the first day of every month."""
    return epidemiology.monthly_prevalence(_read_conditions(spark, data_dir), as_of)


def condition_incidence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each condition's annual incidence as first diagnoses per 1,000 patients at risk."""
    dataset = Dataset(spark, data_dir)
    return epidemiology.incidence(dataset["patients"], dataset["conditions"], as_of)


def survival_after_onset(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the survival curve from first diagnosis for each condition."""
    dataset = Dataset(spark, data_dir)
    return epidemiology.survival_after_onset(
        dataset["patients"], dataset["conditions"], as_of
    )


def prevalence_by_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll active conditions up the code hierarchy, counting each patient once per concept."""
    dataset = Dataset(spark, data_dir)
    return comorbidity.prevalence_by_ancestor(
        dataset["conditions"], dataset["code_parents"]
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conditions that co-occur in patients and compute their lift."""
    return comorbidity.comorbidity_pairs(_read_conditions(spark, data_dir))


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of active conditions with a minimum support of 0.5% of patients."""
    return comorbidity.frequent_sets(_read_conditions(spark, data_dir))


def comorbidity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of conditions that tend to occur in the same patients."""
    return communities.comorbidity_communities(_read_conditions(spark, data_dir))


def similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each patient to another with a near-identical condition set, for case comparison."""
    return similarity.similar_patients(_read_conditions(spark, data_dir))


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link duplicate patient ids by birth date, gender and any current or past postal code."""
    return linkage.link_duplicates(Dataset(spark, data_dir)["patients"])

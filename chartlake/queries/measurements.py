"""Queries for vital signs and lab results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.clinical import LABORATORY, VITAL_SIGNS
from chartlake.operators import labs, measurements, selections, timelines
from chartlake.queries import AS_OF
from chartlake.sources.dataset import Dataset

_SCORED_COLUMNS = (
    "observation_id",
    "code",
    "value_quantity",
    "baseline_name",
    "baseline_unit",
)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["observations"]


def vital_signs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, stddev, range and approximate median per vital sign and unit."""
    return measurements.vital_signs_summary(_read_observations(spark, data_dir))


def lab_results_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 lab results furthest from their population mean, in standard deviations."""
    return labs.abnormal_results(_read_observations(spark, data_dir))


def numeric_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vital signs and lab results that have a finite value."""
    return selections.numeric_observations(
        _read_observations(spark, data_dir), VITAL_SIGNS, LABORATORY
    )


def recent_vitals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the vital signs recorded from 365 days before `as_of` onward, with no upper bound."""
    return selections.recent_vitals(_read_observations(spark, data_dir), as_of)


def measurement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for numeric measurements in all categories."""
    return measurements.measurement_profile(_read_observations(spark, data_dir))


def harmonize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each value to its code's standard unit so that statistics do not mix units."""
    dataset = Dataset(spark, data_dir)
    return measurements.harmonize_units(
        dataset["observations"], dataset["unit_conversions"]
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per measurement by month, by year and overall."""
    return measurements.approx_patient_counts(_read_observations(spark, data_dir))


def lab_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each lab test with at least 50 results."""
    return labs.compute_baselines(_read_observations(spark, data_dir))


def labs_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result to every baseline for its code."""
    joined = labs.with_baselines(_read_observations(spark, data_dir))
    return joined.select(*_SCORED_COLUMNS, "mean_val", "std_val")


def lab_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab result's z-score and flag against every baseline for its code."""
    return labs.compute_z_scores(_read_observations(spark, data_dir))


def top_lab_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most extreme z-scores, unrounded, with their baselines."""
    outliers = labs.top_outliers(
        labs.with_baselines(_read_observations(spark, data_dir))
    )
    return outliers.select(*_SCORED_COLUMNS, "z_score")


def lab_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each lab result against the reference range for the patient's age and gender."""
    dataset = Dataset(spark, data_dir)
    return labs.flag_by_reference_range(
        dataset["observations"], dataset["patients"], dataset["reference_ranges"]
    )


def approx_lab_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the central 95% interval per lab test and gender as a proxy for reference ranges."""
    dataset = Dataset(spark, data_dir)
    return labs.approx_reference_intervals(dataset["observations"], dataset["patients"])


def lab_delta_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab result's change from the same patient's previous result."""
    return timelines.delta_checks(_read_observations(spark, data_dir))


def rolling_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vital sign reading with the patient's trailing 365-day count, mean and max."""
    return timelines.rolling_vitals(_read_observations(spark, data_dir))


def measurement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rate of change in each patient's vital signs and lab values."""
    return timelines.measurement_trends(_read_observations(spark, data_dir))


def labs_before_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result per lab test in the year before each first diagnosis."""
    dataset = Dataset(spark, data_dir)
    return timelines.labs_before_onset(dataset["conditions"], dataset["observations"])

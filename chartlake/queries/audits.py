"""Data quality audits of the stored clinical tables."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import quality, versions
from chartlake.operators.record_sets import summarize_tables
from chartlake.session import run_in_parallel
from chartlake.sources.dataset import Dataset


def reload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each run reloaded from an earlier run, and how many of them changed."""
    tables = Dataset(spark, data_dir).clinical()
    overlaps = run_in_parallel(
        spark, lambda name: versions.reload_overlap(tables[name]), tables
    )
    return summarize_tables(overlaps, lambda _, overlap: overlap)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with no matching patient, which inner joins to patients silently drop."""
    return quality.orphan_facts(**Dataset(spark, data_dir).clinical())


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of every clinical column per run."""
    return quality.column_completeness(Dataset(spark, data_dir).clinical())


def timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts dated before birth, after death or after load time, or ending before they start."""
    return quality.timeline_violations(**Dataset(spark, data_dir).clinical())


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every code in use, showing inconsistent names or units that split report groups."""
    dataset = Dataset(spark, data_dir)
    return quality.code_dictionary(dataset["conditions"], dataset["observations"])


def run_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's lab values with the overall baseline to detect miscalibrated deliveries."""
    return quality.run_value_drift(Dataset(spark, data_dir)["observations"])

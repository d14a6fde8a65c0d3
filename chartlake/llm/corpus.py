"""Helpers for reading tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import configure

# Texts are long, so batches capped only by row count would use too much memory on small executors.
LONG_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings, plus any long-text settings the cluster has not set."""
    for key, value in LONG_TEXT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return configure(spark)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")

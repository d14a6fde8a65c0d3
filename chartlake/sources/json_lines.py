"""Read and write newline-delimited JSON that round-trips losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

# Spark's default timestamp format would truncate microseconds to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row to a directory that must not already exist."""
    df.write.options(**LOSSLESS_JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines directory, failing on any line that does not match `schema`."""
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def stage_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in `<path>/<table>/` as staged records, one per line and one batch per file.

    Unlike `read_json_lines`, this leaves each line unparsed for downstream validation.
    """
    lines = spark.read.text(f"{path.rstrip('/')}/*").filter("trim(value) <> ''")
    return lines.select(
        monotonically_increasing_id().alias("record_id"),
        expr("shiftrightunsigned(xxhash64(_metadata.file_path), 1) AS batch_id"),
        expr("split_part(_metadata.file_path, '/', -2) AS table_name"),
        col("value").alias("payload"),
    )

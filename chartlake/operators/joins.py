"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, StringType, StructField

from chartlake.session import checkpoint_with_metric

BROADCAST_LIMIT_SETTING = "spark.chartlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a DataFrame that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"16L + 4L * coalesce(octet_length(to_json(`{field.name}`)), 0)"


def _total_bytes(df: DataFrame) -> Column:
    return expr(
        f"coalesce(sum(16L + {' + '.join(map(_field_size_sql, df.schema))}), 0)"
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if its size is within the limit.

    Spark estimates an aggregate to be as large as its input, so without measuring the size, the
    fact table would be shuffled even when joined to a few hundred rows. A DataFrame over the limit
    falls back to a shuffle join. The checkpoint matters there too: adaptive query execution splits
    a skewed partition only when both sides come directly from a shuffle, which is not the case for
    an aggregate on the join key.
    """
    return broadcast_if_small_with_size(lookup_df)[0]


def broadcast_if_small_with_size(lookup_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of `broadcast_if_small` and its size in bytes, which is 0 only if empty."""
    checkpointed_df, size = checkpoint_with_metric(lookup_df, _total_bytes(lookup_df))
    return (
        broadcast(checkpointed_df)
        if size <= get_broadcast_limit(lookup_df.sparkSession)
        else checkpointed_df
    ), size


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with nulls treated as equal, as in `groupBy`. Key columns come from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )

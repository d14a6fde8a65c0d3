"""A merge-on-read table that supports upserts and deletes by key."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.sources.table import MicroBatch, BucketSpec, Table, bucket_of
from chartlake.sources.warehouse import Warehouse

MAX_PENDING_MERGES = 32
MAX_BUCKETS = 256


class KeyedTable:
    """A table with `keys` as its primary key, bucketed by the first key column.

    A micro-batch's keys span many files, so copy-on-write would rewrite much of the table on every
    merge. Instead, merges append only the changed rows and reads select the latest row per key. A
    bucket is compacted once it has more than `max_pending` pending merges. A new table gets one
    bucket per shuffle partition, up to `MAX_BUCKETS`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        max_pending: int = MAX_PENDING_MERGES,
    ):
        spark = warehouse.spark
        storage_schema = schemas.schema(
            schema.toNullable(), is_deleted=schemas.BOOLEAN, merge=schemas.LONG
        )
        num_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
        )
        bucket_spec = BucketSpec(keys[0], num_buckets, sort_by=keys, even=True)
        self._changes = Table(
            spark, f"{warehouse.root}/{name}", storage_schema, bucket_spec
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._max_pending = max_pending

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return all current rows, or those whose first key is in the one-column `key_filter`."""
        changes = self._changes
        return self._newest(
            changes.read() if key_filter is None else changes.matching(key_filter)
        )

    def merge(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert `df`, which must be unique by key. A row with `is_deleted` set deletes its key."""
        self._changes.append(self._numbered(df), batch)
        directories = self._changes.version().folders
        pending_counts = Counter(map(bucket_of, directories))
        if to_compact := [
            d for d in directories if pending_counts[bucket_of(d)] > self._max_pending
        ]:
            self._changes.rewrite(
                to_compact, lambda changes: self._numbered(self._newest(changes))
            )

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [column for column in self._columns if column not in self._keys]
        latest_row = max_by(struct(*value_columns, "is_deleted"), "merge").alias(
            "newest"
        )
        current = (
            changes.groupBy(*self._keys)
            .agg(latest_row)
            .selectExpr(*self._keys, "newest.*")
        )
        return current.filter("NOT is_deleted").selectExpr(*self._columns)

    def _numbered(self, df: DataFrame) -> DataFrame:
        if "is_deleted" not in df.columns:
            df = df.withColumn("is_deleted", lit(False))
        return df.withColumn("merge", lit(self._changes.version().number + 1))

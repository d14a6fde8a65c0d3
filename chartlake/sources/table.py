"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses rows if the job fails midway. Instead, each write goes to a new
directory and is committed by a numbered manifest that lists the table's data directories:

    <table>/data/write=<id>/bucket=<n>/part-*.parquet
    <table>/versions/0000000007.json

Files are never deleted. Directories that the latest version does not reference are no longer part
of the table and are left to the storage retention policy.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from chartlake.session import create_local_df
from chartlake.sources.storage import Folder

_log = logging.getLogger(__name__)

VERSIONS_DIR = "versions"


class MicroBatch(NamedTuple):
    """A micro-batch identifier: the streaming query ID and the batch ID."""

    stream: str
    number: int


class BucketSpec(NamedTuple):
    """Bucketing config: each write is hash-partitioned on `column` into at most `count` buckets.

    Files are sorted by `sort_by` so that filters on those columns skip most Parquet pages. The
    bucket count is fixed when the table is created. Set `even` if large writes are distributed
    across all buckets without skew, so that a single task can write each bucket.
    """

    column: str
    count: int
    sort_by: Sequence[str] = ()
    even: bool = False


@dataclass(frozen=True)
class Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    bucket_count: int | None = None


def _version_file(number: int) -> str:
    return f"{VERSIONS_DIR}/{number:010d}.json"


def bucket_of(folder: str) -> int:
    return int(folder.rpartition("/bucket=")[2])


class Table:
    """A table stored at `path`. `optional` columns may be omitted on write and default to null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_spec: BucketSpec | None = None,
        optional: StructType | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._buckets = bucket_spec
        self._stored = StructType([*schema, *(optional or [])])
        self._folder = Folder(spark, path)

    def with_optional(self, columns: StructType) -> "Table":
        """Return this table with extra optional columns, which other readers do not see."""
        optional = StructType([*self._stored.fields[len(self.schema) :], *columns])
        return Table(
            self.spark, self._folder.path, self.schema, self._buckets, optional
        )

    def version(self) -> Version:
        """Return the latest version, or version 0 if the table does not exist."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if latest == 0:
            return Version()
        return Version(**json.loads(self._folder.read_text(_version_file(latest))))

    def holds(self, batch: MicroBatch) -> bool:
        """Return whether `batch` is already committed and must be skipped on replay."""
        return self.version().last_batches.get(batch.stream, -1) >= batch.number

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. It is empty if the table does not exist."""
        return self._read(self.version().folders)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of `keys_df`, reading only the relevant buckets."""
        df = self._read(self._folders_for(keys_df))
        return df.join(keys_df, keys_df.columns, "semi").selectExpr(*df.columns)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        self._publish()

    def append(
        self, df: DataFrame, batch: MicroBatch | None = None, shuffle: bool = True
    ) -> int:
        """Append `df` and return the number of rows written. A committed `batch` is skipped.

        `shuffle` avoids small files. It is unnecessary if each task already covers few buckets.
        """
        if batch and self.holds(batch):
            return 0
        folders, row_count = self._write(df, shuffle)
        self._publish(added=folders, batch=batch)
        return row_count

    def replace(self, df: DataFrame, shuffle: bool = True) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        old_folders = self.version().folders
        new_folders, row_count = self._write(df, shuffle)
        self._publish(added=new_folders, removed=old_folders)
        return row_count

    def rewrite(
        self,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
        shuffle: bool = True,
    ) -> None:
        """Rewrite `folders` of the current version by applying `transform` to their rows."""
        new_folders, _ = self._write(transform(self._read(folders)), shuffle)
        self._publish(added=new_folders, removed=folders)

    def delete(self, keys_df: DataFrame, insert: DataFrame | None = None) -> None:
        """Delete the rows matching `keys_df` and add any `insert` rows in the same commit.

        Only directories that contain a matching row are rewritten.
        """
        matched_df = self._scan(self._folders_for(keys_df)).join(
            keys_df, keys_df.columns, "semi"
        )
        folders = [
            row.folder for row in matched_df.select("folder").distinct().collect()
        ]

        def apply_changes(df: DataFrame) -> DataFrame:
            df = df.join(keys_df, keys_df.columns, "anti")
            return df if insert is None else df.unionByName(insert.to(self._stored))

        if folders or insert is not None:
            self.rewrite(folders, apply_changes, shuffle=False)

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced data: replaced, rolled back or not yet committed."""
        all_folders = (
            f for name in self._folder.names_in("data") for f in self._folders_of(name)
        )
        referenced = set(self.version().folders)
        return [
            f"{self._folder.path}/data/{f}" for f in all_folders if f not in referenced
        ]

    def _bucket_count(self, version: Version) -> int | None:
        return version.bucket_count or (self._buckets and self._buckets.count)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._buckets.column), self._bucket_count(self.version()))

    def _folders_for(self, keys_df: DataFrame) -> list[str]:
        folders = self.version().folders
        if not (folders and self._buckets and self._buckets.column in keys_df.columns):
            return folders
        bucket_ids = keys_df.agg(collect_set(self._bucket())).first()[0]
        return [folder for folder in folders if bucket_of(folder) in bucket_ids]

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read `folders`, adding a `folder` column with each row's source directory."""
        if not folders:
            return create_local_df(self.spark, [], self._stored).withColumn(
                "folder", lit("")
            )
        data_path = f"{self._folder.path}/data"
        reader = self.spark.read.schema(self._stored).option("basePath", data_path)
        folder_sql = "'write=' || write" + (
            " || '/bucket=' || bucket" if self._buckets else ""
        )
        df = reader.parquet(*(f"{data_path}/{folder}" for folder in folders))
        return df.withColumn("folder", expr(folder_sql))

    def _read(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).selectExpr(*self._stored.names)

    def _write(self, df: DataFrame, shuffle: bool) -> tuple[list[str], int]:
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"Rows for {self._folder.path} lack the columns {sorted(missing)}"
            )
        df = df.to(self._stored)
        write_dir = f"write=w{uuid.uuid4().hex}"
        metrics = Observation()
        if self._buckets:
            df = df.withColumn("bucket", self._bucket())
            df = self._gather_buckets(df) if shuffle else df
        df = df.observe(metrics, expr("count(*) AS row_count"))
        if self._buckets:
            df = df.sortWithinPartitions("bucket", *self._buckets.sort_by)
        partition_by = "bucket" if self._buckets else None
        df.write.parquet(
            f"{self._folder.path}/data/{write_dir}", partitionBy=partition_by
        )
        row_count = metrics.get["row_count"]
        _log.info("Wrote %d rows for %s", row_count, self._folder.path)
        return (self._folders_of(write_dir) if row_count else []), row_count

    def _gather_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket to avoid writing one file per task per bucket.

        Spark ignores the rebalance hint when AQE is off, as it is in stateful streaming batches.
        """
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if self._buckets.even and not aqe_enabled:
            return df.repartitionById(
                self._bucket_count(self.version()), expr("int(bucket)")
            )
        return df.hint("rebalance", "bucket")

    def _folders_of(self, write_dir: str) -> list[str]:
        buckets = self._folder.names_in(f"data/{write_dir}", starting_with="bucket=")
        return [f"{write_dir}/{bucket}" for bucket in buckets] or [write_dir]

    def _publish(
        self,
        added: Collection[str] = (),
        removed: Collection[str] = (),
        batch: MicroBatch | None = None,
    ) -> None:
        while True:
            base_version = self.version()
            if not set(removed) <= set(base_version.folders):
                raise RuntimeError(
                    f"Another job changed the same rows of {self._folder.path}"
                )
            version = Version(
                base_version.number + 1,
                sorted(set(base_version.folders).difference(removed).union(added)),
                base_version.last_batches
                | ({batch.stream: batch.number} if batch else {}),
                self._bucket_count(base_version),
            )
            # Optimistic concurrency: if another writer commits this version first, retry on top of it.
            with suppress(FileExistsError):
                return self._folder.create_text(
                    _version_file(version.number), json.dumps(asdict(version))
                )

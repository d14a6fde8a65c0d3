"""List and read bundle files under a local path or an s3, gs, abfs or hdfs URI.

Spark's built-in file sources hold the full listing on the driver and skip empty files and names
starting with `_` or `.`, all of which a load must account for. This module lists files on the
executors instead, producing a DataFrame that can be sorted and limited before any content is read.

The task functions are nested so that executors can run them without importing this package.
"""

import os
import re
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from chartlake.operators.bundles import filter_bundle_files
from chartlake.session import checkpoint_with_metric

BYTES_PER_TASK = 128 * 1024 * 1024
# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 64 * 1024
CONCURRENT_READS = 16
LISTING_BATCH = 10_000
# Seconds to wait before each attempt to read a file.
READ_RETRY_DELAYS = (0, 0.2, 1.0)


def to_arrow_uri(root: str) -> str:
    """Normalize `root` to a URI or absolute path that Arrow filesystems accept."""
    root = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", str(root)))
    return root if "://" in root else os.path.abspath(root)


def list_bundles(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the `object_name` and `size_bytes` of each bundle under `root` that matches `prefix`.

    The tree is traversed breadth-first, with each level's directories distributed across tasks.
    """
    uri = to_arrow_uri(root)

    def list_entries(
        filesystem: fs.FileSystem, path: str, must_exist: bool
    ) -> Iterator[Sequence]:
        if filesystem.type_name == "local" and os.path.isdir(path):
            with os.scandir(path) as dir_entries:
                for chunk in batched(dir_entries, LISTING_BATCH):
                    yield filesystem.get_file_info([entry.path for entry in chunk])
        else:
            # Arrow has no paginated listing. Use a manifest for very large flat remote directories.
            selector = fs.FileSelector(path, allow_not_found=not must_exist)
            yield from batched(filesystem.get_file_info(selector), LISTING_BATCH)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        base_path = base_path.rstrip("/") + "/"
        for batch in batches:
            for directory in batch["object_name"].to_pylist():
                # A prefix may match nothing, but a missing root is an error.
                for file_infos in list_entries(
                    filesystem, base_path + directory, must_exist=not directory
                ):
                    yield pa.record_batch(
                        {
                            "object_name": [
                                entry.path.removeprefix(base_path)
                                for entry in file_infos
                            ],
                            "size_bytes": [entry.size or 0 for entry in file_infos],
                            "is_folder": [
                                entry.type == fs.FileType.Directory
                                for entry in file_infos
                            ],
                        }
                    )

    directories = spark.range(1).select(
        lit(prefix.rpartition("/")[0]).alias("object_name")
    )
    directory_count, files_by_level = 1, []
    while directory_count:
        num_partitions = min(directory_count, spark.sparkContext.defaultParallelism)
        entries = directories.repartition(num_partitions).mapInArrow(
            list_directories, "object_name string, size_bytes bigint, is_folder boolean"
        )
        entries = entries.filter(col("object_name").startswith(prefix))
        level_entries, directory_count = checkpoint_with_metric(
            entries, count_if("is_folder")
        )
        files_by_level.append(level_entries.filter("NOT is_folder").drop("is_folder"))
        directories = level_entries.filter("is_folder").select("object_name")
    return filter_bundle_files(reduce(DataFrame.unionByName, files_by_level))


def read_bundles(listing: DataFrame, root: str) -> DataFrame:
    """Add each listed file's full `content`, or a `read_error` on failure, retrying I/O errors."""
    uri = to_arrow_uri(root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_file(name: str) -> tuple[str | None, str | None]:
            for delay in READ_RETRY_DELAYS:
                time.sleep(delay)
                try:
                    with filesystem.open_input_stream(
                        f"{base_path.rstrip('/')}/{name}", None
                    ) as stream:
                        return stream.read().decode(), None
                except UnicodeDecodeError as error:
                    return None, f"file is not UTF-8 text: {error}"
                except OSError as error:
                    last_error = f"file cannot be read: {error}"
            return None, last_error

        with ThreadPoolExecutor(CONCURRENT_READS) as pool:
            for batch in batches:
                for offset in range(0, len(batch), CONCURRENT_READS):
                    files = batch.slice(offset, CONCURRENT_READS)
                    contents, errors = zip(
                        *pool.map(read_file, files["object_name"].to_pylist())
                    )
                    files = files.append_column(
                        "content", pa.array(contents, pa.string())
                    )
                    yield files.append_column(
                        "read_error", pa.array(errors, pa.string())
                    )

    cost_bytes = listing.agg(F.sum(col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // BYTES_PER_TASK,
    )
    return (
        listing.select("object_name", "size_bytes")
        .repartition(num_partitions, "object_name")
        .mapInArrow(
            read_files,
            "object_name string, size_bytes bigint, content string, read_error string",
        )
    )

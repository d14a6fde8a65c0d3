"""Deduplication and versioning for append-only tables, where an id can have many rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chartlake import schemas
from chartlake.operators.joins import broadcast_if_small, null_safe_join
from chartlake.operators.running import RunningAggregate, with_running_aggregates
from chartlake.session import ROWS_PER_TASK, choose_partition_count

VERSION_COUNTS_SCHEMA = schemas.schema(
    row_count=schemas.LONG, version_count=schemas.LONG
)
ID_HASH_SLOTS = 4096


def max_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return `keys` and the maximum tuple of `order_by` columns per group. Nulls sort lowest.

    Uses an aggregate rather than a window so that partial aggregation reduces a hot key to one
    row per task before the shuffle.
    """
    max_struct = expr(f"max(struct({', '.join(order_by)})) AS greatest")
    return rows.groupBy(*keys).agg(max_struct).selectExpr(*keys, "greatest.*")


def _content_columns(rows: DataFrame) -> list[str]:
    metadata_columns = (*schemas.LINEAGE_COLUMNS, *schemas.SOURCE_METADATA.names)
    return [column for column in rows.columns[1:] if column not in metadata_columns]


def latest_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a clinical table, keeping the most recently loaded row for each id.

    Ties on `loaded_at` are broken by the remaining columns in table order, so the result does
    not depend on partitioning or row order.
    """
    order_by = [
        "loaded_at",
        *(column for column in rows.columns[1:] if column != "loaded_at"),
    ]
    return max_row_per_group(rows, rows.columns[:1], order_by).selectExpr(*rows.columns)


def latest_observations(observations: DataFrame, *categories: str) -> DataFrame:
    """Return the latest row for each observation, filtered to `categories` if any are given.

    A reload can change an observation's category, so deduplication must consider all rows. The
    category precedes the values in the sort order, so values of other categories are never read.
    """
    if not categories:
        return latest_rows(observations)
    in_categories = col("category").isin(*categories)
    rank_columns = observations.columns[: observations.columns.index("category") + 1]
    other_rows = observations.filter(~in_categories | isnull("category")).select(
        *rank_columns, "loaded_at"
    )
    candidates = observations.filter(in_categories).unionByName(
        other_rows, allowMissingColumns=True
    )
    return latest_rows(candidates).filter(in_categories)


def count_versions(rows: DataFrame) -> DataFrame:
    """Count the rows (`row_count`) and distinct content versions (`version_count`) per id."""
    key = rows.columns[0]
    versions = rows.groupBy(key, *_content_columns(rows)).count()
    return versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )


def latest_with_counts(rows: DataFrame) -> DataFrame:
    """Return `latest_rows` with the `count_versions` columns, shuffling the rows only once.

    To detect skew, ids are hashed into `ID_HASH_SLOTS` slots and rows are counted per slot. An
    oversized slot indicates a hot id, so its rows are partially aggregated before any shuffle.
    """
    key = rows.columns[0]
    slot = pmod(xxhash64(key), ID_HASH_SLOTS)
    slot_sizes = dict(rows.groupBy(slot).count().collect())
    total_rows = sum(slot_sizes.values())
    hot_slots = [
        n
        for n, size in slot_sizes.items()
        if size > ROWS_PER_TASK + 2 * total_rows / ID_HASH_SLOTS
    ]
    id_window = Window.partitionBy(key)
    non_skewed_latest = latest_rows(
        rows.filter(~slot.isin(hot_slots))
        .repartition(choose_partition_count(rows.sparkSession, total_rows), key)
        .withColumn(
            "version", dense_rank().over(id_window.orderBy(*_content_columns(rows)))
        )
        .select(
            *rows.columns,
            count("*").over(id_window).alias("row_count"),
            F.max("version").over(id_window).cast("long").alias("version_count"),
        )
    )
    if not hot_slots:
        return non_skewed_latest
    skewed = rows.filter(slot.isin(hot_slots))
    return non_skewed_latest.unionByName(
        null_safe_join(latest_rows(skewed), count_versions(skewed), [key])
    )


def patient_history(patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 patient dimension, collapsing consecutive identical loads into one row."""
    attributes = _content_columns(patients)
    loads = max_row_per_group(
        patients, ["patient_id", "loaded_at"], [*attributes, "run_id"]
    )
    changes = with_running_aggregates(
        loads.withColumn("said", struct(*attributes)),
        ["patient_id"],
        ["loaded_at"],
        previous=RunningAggregate("max", struct("loaded_at", "said")),
    ).filter("NOT previous.said <=> said")
    return with_running_aggregates(
        changes.select("patient_id", "said", "run_id", "loaded_at"),
        ["patient_id"],
        ["loaded_at"],
        earlier=RunningAggregate("sum", lit(1)),
        valid_to=RunningAggregate("min", "loaded_at", "after"),
    ).selectExpr(
        "patient_id",
        "int(coalesce(earlier, 0) + 1) AS version",
        "said.*",
        "run_id",
        "loaded_at AS valid_from",
        "valid_to",
    )


def reload_overlap(rows: DataFrame) -> DataFrame:
    """Count the ids that each run reloaded, grouped by the run that first loaded them.

    An id counts as changed if the later run contains a row that the first run does not.
    """
    key = rows.columns[0]
    content_columns = _content_columns(rows)
    reloaded = (
        rows.groupBy(key)
        .agg(
            expr("min(struct(loaded_at, run_id)).run_id AS first_run_id"),
            expr("min(run_id) < max(run_id) AS in_several_runs"),
        )
        .filter("in_several_runs")
        .select(key, "first_run_id")
    )
    versions = rows.drop("loaded_at").join(broadcast_if_small(reloaded), key).distinct()
    # After distinct(), each (id, content) window partition has at most one row per run.
    in_first_run = expr("bool_or(run_id = first_run_id)").over(
        Window.partitionBy(key, *content_columns)
    )
    return (
        versions.withColumn("in_first_run", in_first_run)
        .filter("run_id <> first_run_id")
        .groupBy("first_run_id", "run_id", key)
        .agg(expr("bool_or(NOT in_first_run) AS changed"))
        .groupBy("first_run_id", "run_id")
        .agg(expr("count(*) AS shared_ids"), expr("count_if(changed) AS changed_ids"))
    )

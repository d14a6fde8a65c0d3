"""Skew-tolerant running aggregates over ordered groups.

Spark processes each window partition in a single task, which becomes a bottleneck when one group
holds a large share of the table. These hot groups are range-partitioned into consecutive slices.
Each slice evaluates its own window and combines the result with the totals of the other slices.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from chartlake.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    broadcast_if_small_with_size,
)
from chartlake.session import checkpoint

HOT_GROUP_SETTING = "spark.chartlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Spark pushes down rank limits up to this value, so tasks drop excess rows before the shuffle.
_MAX_RANK_PUSHDOWN_LIMIT = 1000

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over a group's strictly preceding, strictly following or all rows."""

    aggregate: Literal["sum", "min", "max"]
    value: Column | str
    side: Literal["before", "after", "all"] = "before"

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        # Spark recomputes shrinking frames per row, so run "after" as "before" in reverse order.
        direction = desc if self.side == "after" else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        frame_end = Window.unboundedFollowing if self.side == "all" else -1
        return self.total().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def total(self) -> Column:
        return _AGGREGATES[self.aggregate](self.value)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys`. An empty window frame yields null.

    Rows that tie on `order_by` are ordered arbitrarily and stay in the same slice, so `order_by`
    should be unique or nearly unique within a group.
    """
    regular_rows, hot_rows = split_hot_groups(rows, keys)
    result = regular_rows.withColumns(
        {name: agg.over(keys, order_by) for name, agg in aggregates.items()}
    )
    if hot_rows is None:
        return result
    return result.unionByName(
        with_sliced_running_aggregates(hot_rows, keys, order_by, aggregates)
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rank_column: str,
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, keeping up to `limit` rows. Empty `keys` ranks globally."""
    if limit is not None and limit <= _MAX_RANK_PUSHDOWN_LIMIT:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    else:
        keyed_rows = rows.withColumn("_table", lit(0))
        rows = with_running_aggregates(
            keyed_rows,
            keys or ["_table"],
            order_by,
            _earlier=RunningAggregate("sum", lit(1)),
        )
        rank = expr("coalesce(_earlier, 0) + 1")
    ranked = rows.withColumn(rank_column, rank).drop("_table", "_earlier")
    return ranked if limit is None else ranked.filter(col(rank_column) <= limit)


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular and hot groups. The second result is None if no group is hot.

    A group is hot if its row count exceeds the session's `HOT_GROUP_SETTING` or `at_most`.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    threshold = min(threshold, at_most or threshold)
    # Counting by hash is cheaper, and a collision only routes a regular group to the slower path.
    rows = checkpoint(rows).withColumn("_group", xxhash64(*keys))
    oversized = (
        rows.groupBy("_group").count().filter(f"count > {threshold}").select("_group")
    )
    hot_groups, num_hot_groups = broadcast_if_small_with_size(oversized)
    if num_hot_groups == 0:
        return rows.drop("_group"), None
    return tuple(
        rows.join(hot_groups, "_group", how).drop("_group") for how in ("anti", "semi")
    )


def with_sliced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Variant of `with_running_aggregates` for rows already known to be in hot groups."""
    # Range bounds are sampled, so checkpoint to keep the slices consistent across both reads.
    range_partitioned = rows.repartitionByRange(*keys, *order_by)
    sliced = checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.total().alias(name) for name, agg in aggregates.items())
    )
    slice_offsets = slice_totals.withColumns(
        {
            name: agg._replace(value=name).over(keys, ["_slice"])
            for name, agg in aggregates.items()
        }
    )
    combined_columns = {
        name: _COMBINERS[agg.aggregate](col(name), agg.over(slice_keys, order_by))
        for name, agg in aggregates.items()
        if agg.side != "all"
    }
    joined = null_safe_join(sliced, broadcast_if_small(slice_offsets), slice_keys)
    # Hash partitioning would assign several slices to some tasks and leave others idle.
    repartitioned = joined.repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), "_slice"
    )
    return repartitioned.withColumns(combined_columns).drop("_slice")
